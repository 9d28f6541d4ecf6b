"""Preparing text for training: filters, deduplication, redaction, tokens and packing."""
