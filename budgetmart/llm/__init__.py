"""Operators for preparing text corpora: cleaning, deduplication, search, encoding and packing."""
