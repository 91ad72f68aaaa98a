"""Idempotent table and text sinks. Retrying a micro-batch never duplicates its rows."""
