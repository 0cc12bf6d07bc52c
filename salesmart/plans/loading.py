"""Loads: profile, clean, quarantine, upsert, profile again, log.

Every load follows the same steps against a ``Warehouse``: profile the bronze
input (Before), clean it, split off rows that break a warehouse constraint
into the quarantine log, upsert the clean rows by primary key into a new
version of the stored table, profile the whole stored table (After), and
append both profiles to the metrics log. ``refresh_warehouse`` runs all eight
loads in dependency order and stops at the first failure.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas as S
from salesmart.operators.constraints import flag_violations
from salesmart.operators.frames import union_all
from salesmart.operators.keys import duplicate_key_map, remap_foreign_key, sort_by_key
from salesmart.operators.upsert import upsert_by_key
from salesmart.plans.gold import publish_full_view
from salesmart.plans.profiles import PROFILES, profile
from salesmart.plans.quality import require_valid_schema
from salesmart.plans.silver import DIMENSIONS, fact_sales, store_duplicate_map
from salesmart.plans.summary import update_sales_totals
from salesmart.sources.archive import read_key_map, read_key_map_archive, write_key_map_archive
from salesmart.sources.landing import current_snapshot, extracts_after, land_bronze_snapshots
from salesmart.sources.warehouse import Warehouse

METRICS_LOG = "DataQuality"
QUARANTINE_LOG = "Quarantine"
_ARCHIVE_SIZES = "StoreMapArchiveSizes"
QUARANTINE_DDL = "TableName string, Rule string, RowKey bigint, Row string, CreatedAt date"


def new_run_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _quarantine_rows(bad: DataFrame, spec: S.SilverTable, run_date: _dt.date) -> DataFrame:
    payload = [c for c in bad.columns if c != "rule"]
    return bad.select(
        F.lit(spec.name).alias("TableName"),
        F.col("rule").alias("Rule"),
        F.col(spec.key).cast("bigint").alias("RowKey"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in payload])).alias("Row"),
        F.lit(run_date).cast("date").alias("CreatedAt"),
    )


def load_table(
    wh: Warehouse,
    source: str,
    spec: S.SilverTable,
    raw: DataFrame,
    cleaned: DataFrame,
    run_date: _dt.date,
    token: str,
    sort_output: bool = False,
    check_unique: bool = True,
    replace: bool = False,
    keep_totals: bool = False,
) -> DataFrame:
    """Upsert ``cleaned`` into ``spec``'s table with Before/After profiles.

    Only the buckets that hold a key of the batch are written again. With
    ``sort_output`` the whole stored table is written in primary-key order instead. With
    ``replace`` the stored row of every key in ``raw`` goes, even where its new
    version was dropped or quarantined. With ``keep_totals`` the stored sales totals
    follow the changed rows, in the same commit.

    Returns the (lazy) metric rows appended for this load; the Before profile is
    logged first, so that it is there if the load fails. ``token`` names this
    load's parts of the appended logs; they are written once, so a retried load
    with the same token does not double its metrics or quarantined rows. The
    cleaned batch is persisted while the table write and the quarantine part
    both read it.
    """
    metrics_log = f"{METRICS_LOG}/CreatedAt={run_date.isoformat()}"
    before = profile(source, raw, run_date, "Before")
    wh.append(metrics_log, before.drop("CreatedAt"), f"{token}-before")
    flagged = flag_violations(cleaned, spec, check_unique).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = flagged.where(F.col("rule").isNull()).drop("rule")
        bad = flagged.where(F.col("rule").isNotNull())
        with wh.one_commit():
            stored = wh.read(spec.name, spec.schema)
            touched = raw if replace else None
            if keep_totals:
                keys = clean.select(spec.key) if touched is None else clean.select(spec.key).union(touched.select(spec.key))
                update_sales_totals(wh, stored, wh.stored_rows(spec.name, spec.schema, keys, spec.key), clean)
            if sort_output:
                wh.write(spec.name, sort_by_key(upsert_by_key(stored, clean, spec.key, touched), spec.key))
            else:
                wh.upsert(spec.name, spec.schema, clean, spec.key, touched)
        wh.append(QUARANTINE_LOG, _quarantine_rows(bad, spec, run_date), token)
    finally:
        flagged.unpersist()
    after = profile(source, wh.read(spec.name, spec.schema), run_date, "After")
    wh.append(metrics_log, after.drop("CreatedAt"), f"{token}-after")
    return before.unionByName(after)


def read_metrics(wh: Warehouse) -> DataFrame:
    """The metrics log; it is partitioned by CreatedAt, so filters on the run date prune folders."""
    schema = S.METRICS_DDL + ", part string"
    return wh.read_log(METRICS_LOG, schema)


def load_dimension(wh: Warehouse, source: str, raw: DataFrame, run_date: _dt.date, token: str) -> DataFrame:
    """Load one dimension; an extract whose columns or types differ from its schema fails the load."""
    require_valid_schema(source, raw)
    spec = DIMENSIONS[source]
    return load_table(wh, source, spec.table, raw, spec.transform(raw, run_date), run_date, token)


def _archive_store_duplicates_once(wh: Warehouse, store: DataFrame, archive_path: str, token: str) -> None:
    """Archive a refresh's store map, unless an earlier attempt of the same refresh did.

    The archive's size before the refresh is noted first, so a larger archive has this map already.
    """
    size = read_key_map_archive(store.sparkSession, archive_path).count()
    wh.append(_ARCHIVE_SIZES, store.sparkSession.createDataFrame([(size,)], "archived bigint"), token)
    noted = wh.read_log(_ARCHIVE_SIZES, "archived bigint, part string").where(F.col("part") == token).first()["archived"]
    if size == noted:
        archive_store_duplicates(store, archive_path)


def archive_store_duplicates(store: DataFrame, archive_path: str) -> DataFrame:
    """Append this run's duplicate-store map to the archive and return the map."""
    require_valid_schema("store", store)
    key_map = store_duplicate_map(store)
    write_key_map_archive(key_map, archive_path)
    return key_map


def load_fact(
    wh: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    archive_path: str,
    run_date: _dt.date,
    token: str,
    replace: bool = False,
    keep_totals: bool = False,
) -> DataFrame:
    """Load FactSales; store keys go through the archived duplicate map.

    Loads of new extracts only set ``replace``: an order whose newest version has
    no customer or breaks a rule then leaves the table, as in a full load.
    The order and customer extracts must match their schemas, else the load fails.
    """
    require_valid_schema("sales_order_header", orders)
    require_valid_schema("sales_customer", customers)
    spark = orders.sparkSession
    store_map = read_key_map(spark, archive_path)
    cleaned = fact_sales(orders, customers, store_map)
    return load_table(wh, "sales_order_header", S.FACT_SALES, orders, cleaned, run_date, token, check_unique=False, replace=replace, keep_totals=keep_totals)


# Load order of a refresh: dimensions first, the store map before the stores
# and the fact, the fact last.
REFRESH_ORDER = [
    "address",
    "credit_card",
    "ship_method",
    "sales_territory",
    "store",
    "person",
    "currency_rate",
    "sales_order_header",
]


def finished_tables(wh: Warehouse, run_date: _dt.date, run_id: str) -> list[str]:
    """The sources whose load this refresh has finished: their After metrics are logged last."""
    log = f"{METRICS_LOG}/CreatedAt={run_date.isoformat()}"
    last = {f"{run_id}-{source}-after": source for source in REFRESH_ORDER}
    done = wh.parts.records().where((F.col("log") == log) & F.col("token").isin(*last)).select("token").collect()
    return sorted((last[row["token"]] for row in done), key=REFRESH_ORDER.index)


def refresh_warehouse(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    wh: Warehouse,
    archive_path: str,
    run_date: _dt.date,
    run_id: str | None = None,
) -> DataFrame:
    """Run the whole bronze-to-silver refresh; return the metric rows it appended.

    A refresh that stopped is resumed by calling it again with the same ``run_id``, extracts and
    ``run_date``. It skips the tables it has finished, and each metric, quarantined row and store pair is there once.
    """
    finished = finished_tables(wh, run_date, run_id) if run_id else []
    run_id = run_id or new_run_id()
    tokens = []
    for source in REFRESH_ORDER:
        token = f"{run_id}-{source}"
        tokens += [f"{token}-before", f"{token}-after"]
        if source in finished:
            continue
        if source == "sales_order_header":
            load_fact(wh, bronze[source], bronze["sales_customer"], archive_path, run_date, token)
        else:
            if source == "store":
                _archive_store_duplicates_once(wh, bronze["store"], archive_path, run_id)
            load_dimension(wh, source, bronze[source], run_date, token)
    return read_metrics(wh).where(F.col("part").isin(tokens)).drop("part")


def refresh_report(wh: Warehouse) -> DataFrame:
    """One row per silver table: source, table_name, its stored rows and the rows about it in the metrics log."""
    metrics = read_metrics(wh).groupBy("TableName").agg(F.count("*").alias("metric_rows"))
    tables = []
    for source in REFRESH_ORDER:
        spec = S.FACT_SALES if source == "sales_order_header" else DIMENSIONS[source].table
        rows = wh.read(spec.name, spec.schema).agg(F.count("*").alias("stored_rows"))
        tables.append(rows.select(F.lit(source).alias("source"), F.lit(PROFILES[source][0]).alias("TableName"), F.lit(spec.name).alias("table_name"), "stored_rows"))
    return union_all(tables).join(metrics, "TableName", "left").select("source", "table_name", "stored_rows", F.coalesce("metric_rows", F.lit(0)).alias("metric_rows"))


HIGH_WATER_LOG = "FactSalesHighWater"
_HIGH_WATER_DDL = "ExtractedAt timestamp_ntz, part string"


def fact_high_water(wh: Warehouse):
    """The latest ExtractedAt already loaded into FactSales, or None."""
    return wh.read_log(HIGH_WATER_LOG, _HIGH_WATER_DDL).agg(F.max("ExtractedAt")).first()[0]


def incremental_fact_load(
    wh: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    archive_path: str,
    run_date: _dt.date,
    token: str,
    keep_totals: bool = False,
) -> DataFrame:
    """Bring FactSales up to date with only the extracts newer than its high-water mark.

    Of ``orders`` from :func:`read_order_extracts`, folders of days before the mark are not read; other
    frames are read whole and filtered. The new mark is recorded only after the
    upsert has committed; a failed run leaves the old mark and is simply run
    again. With ``keep_totals`` the stored sales totals are brought up to date in the same commit.
    """
    new = extracts_after(orders, fact_high_water(wh))
    load_fact(wh, new, customers, archive_path, run_date, token, replace=True, keep_totals=keep_totals)
    newest = new.agg(F.max("ExtractedAt").alias("ExtractedAt"))
    if newest.first()[0] is not None:
        wh.append(HIGH_WATER_LOG, newest, token)
    return wh.read(S.FACT_SALES.name, S.FACT_SALES.schema)


# Fact keys whose dimension keeps one row per business value, by source.
_MERGED_KEYS = {"credit_card": "CreditCardID", "sales_territory": "TerritoryID", "ship_method": "ShipMethodID"}


def repair_merged_fact_keys(wh: Warehouse, bronze: dict[str, DataFrame], run_date: _dt.date) -> DataFrame:
    """Store FactSales again with keys of merged cards, territories and ship methods pointing at the kept row.

    Keys that were dropped for another reason, unknown keys and NULL stay as they are.
    """
    fact = wh.read(S.FACT_SALES.name, S.FACT_SALES.schema)
    for source, fk in _MERGED_KEYS.items():
        spec = DIMENSIONS[source]
        merged = duplicate_key_map(spec.filtered(bronze[source], run_date), spec.table.key, spec.dedup_on[0], null_group=True)
        fact = remap_foreign_key(fact, fk, merged, key=spec.table.key)
    wh.write(S.FACT_SALES.name, fact.select(*(F.col(f.name).cast(f.dataType) for f in S.FACT_SALES.schema)))
    return wh.read(S.FACT_SALES.name, S.FACT_SALES.schema)


def land_and_refresh(
    spark: SparkSession, tables: dict[str, DataFrame], landing_root: str, wh: Warehouse, archive_path: str, run_date: _dt.date
) -> DataFrame:
    """Land the source tables, refresh a lasting warehouse from what landed, and publish the reporting view again."""
    land_bronze_snapshots(spark, tables, landing_root, run_date)
    landed = {t: current_snapshot(spark, landing_root, S.SOURCE_NAMES[t]) for t in tables}
    refresh_warehouse(spark, landed, wh, archive_path, run_date)
    return publish_full_view(spark, {name: wh.read(name, spec.schema) for name, spec in S.SILVER_TABLES.items()})
