"""Relational building blocks: key maps and dedup, upserts, metrics, constraints."""
