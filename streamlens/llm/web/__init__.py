"""Classify and filter web documents using their URLs and HTML markup."""
