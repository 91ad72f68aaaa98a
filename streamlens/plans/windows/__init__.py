"""Windowed means and joins over stored events, with analyses of their size and skew."""
