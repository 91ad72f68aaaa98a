"""Readers and parsers for the tables, wire formats and log files of a streaming lab."""
