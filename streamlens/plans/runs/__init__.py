"""Analysis of benchmark runs from their output files."""
