"""Detect and mask personally identifiable information (PII)."""
