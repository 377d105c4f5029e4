"""Preparation of training text: deduplication, filtering, scoring, tokenization, packing and vector search."""
