"""The quality profile of each table, logged before (bronze) and after (silver) its load."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from salesmart.operators.metrics import (
    Metric,
    completeness,
    count_distinct,
    max_length,
    maximum,
    min_length,
    minimum,
    profile_table,
    size,
    tag_metrics,
    uniqueness,
)


def _range(col: str, decimal: tuple[int, int] | None = None) -> list[Metric]:
    return [minimum(col, decimal), maximum(col, decimal)]


def _lengths(col: str) -> list[Metric]:
    return [min_length(col), max_length(col)]


# Profile label and metrics per bronze table. The same metrics run over the
# stored silver table after its load (FactSales keeps the SalesOrderHeader label).
PROFILES: dict[str, tuple[str, list[Metric]]] = {
    "address": (
        "Address",
        [
            size(),
            completeness("AddressLine1"),
            *_range("StateProvinceID"),
            count_distinct("AddressLine1", "AddressLine2", "City", "StateProvinceID", "PostalCode"),
            *_lengths("AddressLine1"),
            *_lengths("City"),
        ],
    ),
    "credit_card": (
        "CreditCard",
        [size(), *_lengths("CardNumber"), count_distinct("CardNumber"), *_range("ExpMonth")],
    ),
    "ship_method": (
        "ShipMethod",
        [size(), count_distinct("Name"), *_range("ShipBase", (10, 4)), *_range("ShipRate", (10, 4))],
    ),
    "sales_territory": (
        "Territory",
        [
            size(),
            count_distinct("Name"),
            completeness("Name"),
            completeness("CountryRegionCode"),
            completeness("Group"),
            *[m for c in ("SalesYTD", "SalesLastYear", "CostYTD", "CostLastYear") for m in _range(c, (20, 4))],
        ],
    ),
    "store": ("Store", [size(), count_distinct("Name"), uniqueness("Name")]),
    "person": (
        "Person",
        [
            size(),
            completeness("PersonType"),
            completeness("Title"),
            *_lengths("FirstName"),
            *_lengths("MiddleName"),
            *_lengths("LastName"),
        ],
    ),
    "currency_rate": (
        "CurrencyRate",
        [
            size(),
            *_lengths("FromCurrencyCode"),
            *_lengths("ToCurrencyCode"),
            *_range("AverageRate", (10, 4)),
            *_range("EndOfDayRate", (10, 4)),
        ],
    ),
    "sales_order_header": (
        "SalesOrderHeader",
        [size(), *[m for c in ("SubTotal", "TaxAmt", "Freight", "TotalDue") for m in _range(c, (10, 4))]],
    ),
}


def profile(source: str, df: DataFrame, run_date: _dt.date, status: str = "Before") -> DataFrame:
    """The tagged metric rows of one table's profile."""
    label, metrics = PROFILES[source]
    return tag_metrics(profile_table(df, metrics), label, status, run_date)
