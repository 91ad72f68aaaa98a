"""Deduplication across documents and decontamination against benchmarks."""
