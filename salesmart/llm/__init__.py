"""Preparation of text corpora: cleaning, deduplication, sharding, tokenising and search."""
