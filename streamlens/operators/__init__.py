"""Reusable, skew-resistant DataFrame operators that split hot keys across tasks."""
