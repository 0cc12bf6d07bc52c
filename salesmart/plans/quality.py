"""Data-quality reports: constraints, orphans, rejected rows, column profiles, schema checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas as S
from salesmart.functions.cleaning import cast_date, cast_decimal
from salesmart.operators.constraints import constraint_counts, flag_violations
from salesmart.operators.frames import union_all
from salesmart.operators.keys import group_smallest
from salesmart.plans.orders import current_order_snapshot
from salesmart.plans.silver import DIMENSIONS, fact_sales, fact_sales_from_current, store_duplicate_map


def constraint_violations(bronze: dict[str, DataFrame], run_date: _dt.date) -> DataFrame:
    """Per silver table and rule, the cleaned rows the warehouse would reject."""
    parts = [constraint_counts(spec.transform(bronze[src], run_date), spec.table) for src, spec in DIMENSIONS.items()]
    fact = fact_sales(bronze["sales_order_header"], bronze["sales_customer"], store_duplicate_map(bronze["store"]))
    parts.append(constraint_counts(fact, S.FACT_SALES))
    out = union_all(parts)
    return out


# Fact column, dimension table, dimension key.
RELATIONS = [
    ("PersonID", "DimPerson", "BusinessEntityID"),
    ("StoreID", "DimStore", "BusinessEntityID"),
    ("TerritoryID", "DimTerritory", "TerritoryID"),
    ("BillToAddressID", "DimAddress", "AddressID"),
    ("ShipToAddressID", "DimAddress", "AddressID"),
    ("ShipMethodID", "DimShipMethod", "ShipMethodID"),
    ("CreditCardID", "DimCreditCard", "CreditCardID"),
    ("CurrencyRateID", "DimCurrencyRate", "CurrencyRateID"),
]


def orphan_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relation, fact rows (and distinct keys) whose non-NULL key matches no dimension row.

    All eight key columns of the fact are unpivoted in one pass and reduced to
    distinct (relation, key) pairs with row counts, combined per partition
    before the shuffle; one anti join against the union of dimension keys then
    leaves the orphans. The fact is read once, whatever the number of
    relations.
    """
    fact = tables["FactSales"]
    cells = F.array(*[F.struct(F.lit(fk).alias("fk_column"), F.col(fk).cast("bigint").alias("key")) for fk, _, _ in RELATIONS])
    pairs = (
        fact.select(F.inline(cells))
        .where(F.col("key").isNotNull())
        .groupBy("fk_column", "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dim_keys = union_all(
        tables[dim].select(F.lit(fk).alias("fk_column"), F.col(pk).cast("bigint").alias("key")) for fk, dim, pk in RELATIONS
    )
    orphans = pairs.join(dim_keys, ["fk_column", "key"], "left_anti").groupBy("fk_column").agg(
        F.sum("n").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys")
    )
    relations = fact.sparkSession.createDataFrame(
        [(fk, dim) for fk, dim, _ in RELATIONS], "fk_column string, dim_table string"
    )
    return relations.join(orphans, "fk_column", "left").select(
        "fk_column",
        "dim_table",
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_keys", F.lit(0)).cast("bigint").alias("orphan_keys"),
    )


def _rejections(df: DataFrame, source: str, key: str, reason: str, kept: str | None = None) -> DataFrame:
    return df.select(
        F.lit(source).alias("source_table"),
        F.col(key).cast("bigint").alias("source_key"),
        F.lit(reason).alias("reason"),
        (F.col(kept) if kept else F.lit(None)).cast("bigint").alias("kept_key"),
    )


def rejected_rows_report(bronze: dict[str, DataFrame], run_date: _dt.date) -> DataFrame:
    """Every bronze row that reaches no silver table, with the first reason in load order."""
    parts = []
    for source, spec in DIMENSIONS.items():
        key = spec.table.key
        prepared = spec.prepare(bronze[source], run_date)
        if spec.keep is not None:
            parts.append(_rejections(prepared.where(~spec.keep()), source, key, spec.keep_reason))
        filtered = spec.filtered(bronze[source], run_date)
        if spec.dedup_on:
            groups = group_smallest(filtered, key, spec.dedup_on).drop("group_size")
            groups = groups.select(*[F.col(f"`{c}`").alias(f"_g{i}") for i, c in enumerate(spec.dedup_on)], "smallest")
            cond = [filtered[f"`{c}`"].eqNullSafe(groups[f"_g{i}"]) for i, c in enumerate(spec.dedup_on)]
            tagged = filtered.join(groups, cond)
            parts.append(_rejections(tagged.where(F.col(key) != F.col("smallest")), source, key, "duplicate", "smallest"))
        bad = flag_violations(spec.transform(bronze[source], run_date), spec.table).where(F.col("rule").isNotNull())
        parts.append(_rejections(bad, source, key, "constraint"))
    current = current_order_snapshot(bronze["sales_order_header"])
    customers = bronze["sales_customer"]
    no_customer = current.join(customers.select("CustomerID"), "CustomerID", "left_anti")
    parts.append(_rejections(no_customer, "sales_order_header", "SalesOrderID", "no_customer"))
    fact = fact_sales_from_current(current, customers, store_duplicate_map(bronze["store"]))
    bad_fact = flag_violations(fact, S.FACT_SALES, check_unique=False).where(F.col("rule").isNotNull())
    parts.append(_rejections(bad_fact, "sales_order_header", "SalesOrderID", "constraint"))
    out = union_all(parts)
    return out


_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _column_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, is_string, is_integer) from the tables' schemas."""
    rows = [
        (t, f.name, isinstance(f.dataType, T.StringType), isinstance(f.dataType, _INTEGER_TYPES))
        for t, df in tables.items()
        for f in df.schema.fields
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, is_string boolean, is_integer boolean")


def profile_all_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row, NULL and distinct counts, string lengths and integer ranges of every column.

    Each table is unpivoted to (column, value as text) and reduced to distinct
    (column, value) pairs with counts, combined per partition before the
    shuffle; every statistic then follows from those pairs in one more
    aggregation. The text form compares values exactly (case and spaces
    matter).
    """
    parts = []
    for t, df in tables.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v")) for c in df.columns])
        pairs = df.select(F.inline(cells)).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        stats = pairs.groupBy("column_name").agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
            F.count("v").alias("distinct_count"),
            F.min(F.length("v")).alias("min_length"),
            F.max(F.length("v")).alias("max_length"),
            F.min(F.col("v").try_cast("bigint")).alias("min_int"),
            F.max(F.col("v").try_cast("bigint")).alias("max_int"),
        )
        parts.append(stats.withColumn("table_name", F.lit(t)))
    stats = union_all(parts)
    cat = _column_catalog(spark, tables)
    j = cat.join(stats, ["table_name", "column_name"], "left")
    return j.select(
        "table_name",
        "column_name",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.when(F.col("is_string"), F.col("min_length")).cast("int").alias("min_length"),
        F.when(F.col("is_string"), F.col("max_length")).cast("int").alias("max_length"),
        F.when(F.col("is_integer"), F.col("min_int")).cast("bigint").alias("min_int"),
        F.when(F.col("is_integer"), F.col("max_int")).cast("bigint").alias("max_int"),
    )


def approx_distinct_profile(tables: dict[str, DataFrame], lg_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of the distinct non-NULL values of every column.

    Each table is unpivoted to (column, value as text) and aggregated per
    column with a fixed-size sketch: each task keeps one sketch per column, so
    memory and shuffle do not grow with the data. 2 to the power 14 buckets (a
    standard error of about 0.8%) keep every estimate well inside 5% of the
    exact count, also over a hundred columns at once.
    """
    parts = []
    for t, df in tables.items():
        # Sketches skip empty strings, hence the sign before each value.
        cells = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.concat(F.lit("="), F.col(f"`{c}`").cast("string")).alias("v")) for c in df.columns]
        )
        est = (
            df.select(F.inline(cells))
            .groupBy("column_name")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("v", lg_buckets)).cast("double").alias("approx_distinct"))
        )
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        parts.append(
            names.join(est, "column_name", "left").select(
                F.lit(t).alias("table_name"), "column_name", F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct")
            )
        )
    return union_all(parts)


def profile_before_after(metrics: DataFrame) -> DataFrame:
    """Before and After value of each metric of one refresh, side by side, with the change."""
    before = F.max(F.when(F.col("Status") == "Before", F.col("Value")))
    after = F.max(F.when(F.col("Status") == "After", F.col("Value")))
    return (
        metrics.groupBy("TableName", "Entity", "Instance", "Name")
        .agg(before.alias("before_value"), after.alias("after_value"))
        .withColumn("change", (F.col("after_value") - F.col("before_value")).cast("decimal(21,4)"))
    )


def schema_report(table: str, found: T.StructType, expected: T.StructType) -> list[tuple]:
    """Rows (table, column, expected type, found type, status); names compare case-insensitively."""
    exp = {f.name.lower(): f for f in expected.fields}
    got = {f.name.lower(): f for f in found.fields}
    rows = []
    for low, f in exp.items():
        g = got.get(low)
        found_type = g.dataType.simpleString() if g else None
        status = "missing" if g is None else ("ok" if found_type == f.dataType.simpleString() else "type_mismatch")
        rows.append((table, f.name, f.dataType.simpleString(), found_type, status))
    for low, g in got.items():
        if low not in exp:
            rows.append((table, g.name, None, g.dataType.simpleString(), "extra"))
    return rows


SCHEMA_REPORT_DDL = "table_name string, column_name string, expected_type string, found_type string, status string"


def validate_bronze_schema(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Compare each bronze table's columns and types with its extract's declared schema."""
    rows = [r for t, df in tables.items() for r in schema_report(t, df.schema, S.bronze_schema(t))]
    return spark.createDataFrame(rows, SCHEMA_REPORT_DDL)


def require_valid_schema(table: str, df: DataFrame) -> None:
    """Fail the load of a table whose columns or types differ from its extract's schema."""
    bad = [r for r in schema_report(table, df.schema, S.bronze_schema(table)) if r[4] != "ok"]
    if bad:
        raise ValueError(f"bronze table {table} does not match its schema: {bad}")


QUARANTINE_REPORT_DDL = "TableName string, RowKey bigint, Rule string, Row string"


def _quarantined(flagged: DataFrame, spec: S.SilverTable) -> DataFrame:
    payload = [c for c in flagged.columns if c != "rule"]
    return flagged.where(F.col("rule").isNotNull()).select(
        F.lit(spec.name).alias("TableName"),
        F.col(spec.key).cast("bigint").alias("RowKey"),
        F.col("rule").alias("Rule"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in payload])).alias("Row"),
    )


def quarantined_rows(bronze: dict[str, DataFrame], run_date: _dt.date) -> DataFrame:
    """The cleaned rows a refresh quarantines, with the first rule each breaks and the row as JSON.

    These are the rows a data steward has to fix at the source; the same rows
    land in the warehouse's quarantine log during a load.
    """
    parts = [
        _quarantined(flag_violations(spec.transform(bronze[src], run_date), spec.table), spec.table)
        for src, spec in DIMENSIONS.items()
    ]
    fact = fact_sales(bronze["sales_order_header"], bronze["sales_customer"], store_duplicate_map(bronze["store"]))
    parts.append(_quarantined(flag_violations(fact, S.FACT_SALES, check_unique=False), S.FACT_SALES))
    out = union_all(parts)
    return out


def reconcile_revenue(orders: DataFrame, customers: DataFrame, store_map: DataFrame) -> DataFrame:
    """What became of the source's order value, per order year and outcome.

    The current version of an order is ``reported``, or missing from the reporting view's revenue
    for the first reason that applies: it has ``no_customer``, it was ``quarantined``, its total is
    ``unreadable``, or ``too_large`` for the fact's column.
    """
    current = current_order_snapshot(orders).withColumn("source_total", cast_decimal("TotalDue", 20, 4))
    unknown = current.join(customers.select("CustomerID"), "CustomerID", "left_anti").select(
        cast_date("OrderDate").alias("OrderDate"), "source_total", F.lit("no_customer").alias("outcome")
    )
    fact = flag_violations(fact_sales_from_current(current, customers, store_map, keep=["source_total"]), S.FACT_SALES, check_unique=False)
    outcome = (
        F.when(F.col("rule").isNotNull(), "quarantined").when(F.col("source_total").isNull(), "unreadable")
        .when(F.col("TotalDue").isNull(), "too_large").otherwise("reported")
    )
    every = unknown.unionByName(fact.select("OrderDate", "source_total", outcome.alias("outcome")))
    return every.groupBy(F.year("OrderDate").alias("order_year"), "outcome").agg(
        F.count("*").alias("orders"), F.sum("source_total").cast("decimal(30,4)").alias("source_revenue")
    )
