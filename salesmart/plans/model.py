"""The silver tables as a lazy plan, without writing anything.

Loading into an empty warehouse stores exactly the clean rows of each
cleaned batch, so reports over "the warehouse after one refresh" can be
planned straight from the bronze extracts: Catalyst then sees one plan from
scan to report and prunes columns and pushes filters all the way down.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from salesmart import schemas as S
from salesmart.operators.constraints import split_quarantine
from salesmart.plans.silver import DIMENSIONS, fact_sales, store_duplicate_map


class SilverModel:
    """Lazily built silver tables over a dict of bronze DataFrames."""

    def __init__(self, bronze: dict[str, DataFrame], run_date: _dt.date):
        self.bronze = bronze
        self.run_date = run_date
        self._cache: dict[str, DataFrame] = {}

    def dimension(self, source: str) -> DataFrame:
        if source not in self._cache:
            spec = DIMENSIONS[source]
            clean, _ = split_quarantine(spec.transform(self.bronze[source], self.run_date), spec.table)
            self._cache[source] = clean
        return self._cache[source]

    def store_map(self) -> DataFrame:
        return store_duplicate_map(self.bronze["store"])

    def fact(self) -> DataFrame:
        if "fact" not in self._cache:
            cleaned = fact_sales(self.bronze["sales_order_header"], self.bronze["sales_customer"], self.store_map())
            clean, _ = split_quarantine(cleaned, S.FACT_SALES, check_unique=False)
            self._cache["fact"] = clean
        return self._cache["fact"]

    def tables(self) -> dict[str, DataFrame]:
        """Silver table name to DataFrame, all eight tables."""
        out = {DIMENSIONS[s].table.name: self.dimension(s) for s in DIMENSIONS}
        out[S.FACT_SALES.name] = self.fact()
        return out
