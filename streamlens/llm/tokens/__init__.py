"""Tokenization, decoding and file storage for token ids."""
