"""salesmart: a PySpark sales warehouse.

Lands operational extracts as bronze Parquet, cleans them into a star schema of
seven dimensions and one fact (silver), merges duplicate stores and repairs the
keys that point at them, upserts every table by primary key, logs data-quality
metrics before and after each load, and exposes a denormalised reporting view
(gold) plus the reports built on it.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs", "session"]
