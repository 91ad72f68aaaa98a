"""Models trained on data from benchmark runs."""
