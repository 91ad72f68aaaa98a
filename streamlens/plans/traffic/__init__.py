"""Sender throughput, queue and delivery metrics, computed from recorded events."""
