"""Operators for preparing text corpora: filtering, deduplication, privacy, tokens and packing."""
