"""Runnable jobs: each takes a session and the folder of bronze extracts.

These are the entry points a scheduler or notebook calls. Each reads the
bronze tables it needs from ``bronze_dir`` and returns a DataFrame. Jobs that
load a warehouse create a fresh one (and a fresh key-map archive) under the
session's checkpoint folder; reports about "the warehouse after one refresh"
are planned straight from the extracts (see ``plans.model``), which gives the
same rows without writing anything.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas as S
from salesmart.operators.frames import union_all
from salesmart.plans import currency, gold, history, quality, reports, stores
from salesmart.plans.loading import (
    archive_store_duplicates as _archive,
    load_dimension,
    load_fact,
    new_run_id,
    refresh_warehouse as _refresh,
    repair_merged_fact_keys as _repair,
)
from salesmart.plans.model import SilverModel
from salesmart.plans.orders import current_order_snapshot as _current
from salesmart.plans.orders import order_version_history as _history
from salesmart.plans.profiles import profile
from salesmart.plans.silver import DIMENSIONS
from salesmart.session import new_work_dir
from salesmart.sources.archive import read_key_map
from salesmart.sources.bronze import read_all_bronze, read_bronze
from salesmart.sources.landing import land_bronze_snapshots as _land
from salesmart.sources.warehouse import Warehouse


def _today() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


def _model(spark: SparkSession, bronze_dir: str, run_date: _dt.date | None = None) -> SilverModel:
    return SilverModel(read_all_bronze(spark, bronze_dir), run_date or _today())


class Workspace:
    """A fresh warehouse and key-map archive for one job run."""

    def __init__(self, spark: SparkSession):
        root = new_work_dir(spark, "warehouse")
        self.warehouse = Warehouse(spark, f"{root}/silver")
        self.archive = f"{root}/store_duplicates.csv"


# -- flagship --------------------------------------------------------------


def revenue_by_store(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Revenue and orders per store after duplicate stores are merged."""
    m = _model(spark, bronze_dir)
    return reports.revenue_by_store(m.fact(), m.dimension("store"))


# -- orders ----------------------------------------------------------------


def current_order_snapshot(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The current state of every order after the last extract."""
    return _current(read_bronze(spark, bronze_dir, "sales_order_header"))


def order_version_history(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """How each order arrived over the extracts."""
    return _history(read_bronze(spark, bronze_dir, "sales_order_header"))


def fact_sales_scd_history(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """How long FactSales showed each status of each order."""
    return history.fact_sales_scd_history(read_bronze(spark, bronze_dir, "sales_order_header"), read_bronze(spark, bronze_dir, "sales_customer"))


def month_end_order_book(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders and their value per status at each month end, as the warehouse knew them then."""
    return history.month_end_order_book(read_bronze(spark, bronze_dir, "sales_order_header"), read_bronze(spark, bronze_dir, "sales_customer"))


# -- loads -----------------------------------------------------------------


def _load_dimension_job(spark: SparkSession, bronze_dir: str, source: str) -> DataFrame:
    ws = Workspace(spark)
    raw = read_bronze(spark, bronze_dir, source)
    if source == "store":
        _archive(raw, ws.archive)
    load_dimension(ws.warehouse, source, raw, _today(), f"{new_run_id()}-{source}")
    table = DIMENSIONS[source].table
    return ws.warehouse.read(table.name, table.schema)


def load_dim_address(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Load DimAddress into a fresh warehouse; returns the stored table."""
    return _load_dimension_job(spark, bronze_dir, "address")


def load_dim_credit_card(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Load DimCreditCard (one card per number) into a fresh warehouse; returns the stored table."""
    return _load_dimension_job(spark, bronze_dir, "credit_card")


def load_dim_territory(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Load DimTerritory (one territory per cleaned name) into a fresh warehouse; returns the stored table."""
    return _load_dimension_job(spark, bronze_dir, "sales_territory")


def load_dim_ship_method(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Load DimShipMethod (one method per cleaned name) into a fresh warehouse; returns the stored table."""
    return _load_dimension_job(spark, bronze_dir, "ship_method")


def load_dim_store(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Archive the store map, then load DimStore (duplicates merged) into a fresh warehouse."""
    return _load_dimension_job(spark, bronze_dir, "store")


def load_dim_person(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Load DimPerson (defaults and name casing) into a fresh warehouse; returns the stored table."""
    return _load_dimension_job(spark, bronze_dir, "person")


def load_dim_currency_rate(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Load DimCurrencyRate (typed dates and rates) into a fresh warehouse; returns the stored table."""
    return _load_dimension_job(spark, bronze_dir, "currency_rate")


def load_fact_sales(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Archive the store map, then load FactSales from the current order versions."""
    ws = Workspace(spark)
    orders = read_bronze(spark, bronze_dir, "sales_order_header")
    customers = read_bronze(spark, bronze_dir, "sales_customer")
    store = read_bronze(spark, bronze_dir, "store")
    _archive(store, ws.archive)
    load_fact(ws.warehouse, orders, customers, ws.archive, _today(), f"{new_run_id()}-fact")
    return ws.warehouse.read(S.FACT_SALES.name, S.FACT_SALES.schema)


def repair_merged_fact_keys(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Load FactSales, then point its cards, territories and ship methods at the rows that merging kept."""
    ws = Workspace(spark)
    bronze = read_all_bronze(spark, bronze_dir)
    _archive(bronze["store"], ws.archive)
    load_fact(ws.warehouse, bronze["sales_order_header"], bronze["sales_customer"], ws.archive, _today(), f"{new_run_id()}-fact")
    return _repair(ws.warehouse, bronze, _today())


def refresh_warehouse(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The whole bronze-to-silver refresh; returns the metric rows it logged."""
    ws = Workspace(spark)
    return _refresh(spark, read_all_bronze(spark, bronze_dir), ws.warehouse, ws.archive, _today())


def gold_full_view(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Refresh a warehouse, then publish the reporting view over its stored tables."""
    ws = Workspace(spark)
    _refresh(spark, read_all_bronze(spark, bronze_dir), ws.warehouse, ws.archive, _today())
    tables = {name: ws.warehouse.read(name, spec.schema) for name, spec in S.SILVER_TABLES.items()}
    return gold.publish_full_view(spark, tables)


# -- store keys ------------------------------------------------------------


def archive_store_duplicates(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """This run's duplicate-store map, also appended to a fresh archive."""
    ws = Workspace(spark)
    return _archive(read_bronze(spark, bronze_dir, "store"), ws.archive)


def read_store_key_map(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive at ``archive_path`` reduced to one replacement per store."""
    return read_key_map(spark, archive_path)


def store_duplicate_groups(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every member of each cleaned-name group of two or more stores, for review before merging."""
    return stores.store_duplicate_groups(read_bronze(spark, bronze_dir, "store"))


def store_survivor_changes(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Stores whose surviving key changed with the latest refresh, so that joins can be re-pointed."""
    return stores.store_survivor_changes(read_bronze(spark, bronze_dir, "store_previous"), read_bronze(spark, bronze_dir, "store"))


def store_snapshot_changes(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Stores added, removed or changed since the snapshot before."""
    return stores.snapshot_changes(read_bronze(spark, bronze_dir, "store_previous"), read_bronze(spark, bronze_dir, "store"), "BusinessEntityID")


def duplicate_card_numbers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Card numbers held by more than one credit card id in the raw extract."""
    return stores.duplicate_card_numbers(read_bronze(spark, bronze_dir, "credit_card"))


# -- profiles --------------------------------------------------------------


def _profile_job(spark: SparkSession, bronze_dir: str, source: str) -> DataFrame:
    return profile(source, read_bronze(spark, bronze_dir, source), _today(), "Before")


def profile_address(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The Address quality profile of the bronze extract (Status Before)."""
    return _profile_job(spark, bronze_dir, "address")


def profile_credit_card(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The CreditCard quality profile of the bronze extract (Status Before)."""
    return _profile_job(spark, bronze_dir, "credit_card")


def profile_ship_method(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The ShipMethod quality profile of the bronze extract (Status Before)."""
    return _profile_job(spark, bronze_dir, "ship_method")


def profile_territory(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The Territory quality profile of the bronze extract (Status Before)."""
    return _profile_job(spark, bronze_dir, "sales_territory")


def profile_store(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The Store quality profile of the bronze extract (Status Before)."""
    return _profile_job(spark, bronze_dir, "store")


def profile_person(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The Person quality profile of the bronze extract (Status Before)."""
    return _profile_job(spark, bronze_dir, "person")


def profile_currency_rate(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The CurrencyRate quality profile of the bronze extract (Status Before)."""
    return _profile_job(spark, bronze_dir, "currency_rate")


def profile_sales_order_header(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The SalesOrderHeader quality profile of the bronze extract, every extract row counted."""
    return _profile_job(spark, bronze_dir, "sales_order_header")


def profile_all_columns(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Row, NULL and distinct counts, lengths and integer ranges of every bronze column."""
    return quality.profile_all_columns(spark, read_all_bronze(spark, bronze_dir))


def approx_distinct_profile(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Sketch-based distinct counts of every bronze column."""
    return quality.approx_distinct_profile(read_all_bronze(spark, bronze_dir))


def profile_before_after(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Before and After metrics of one refresh into an empty warehouse, side by side.

    After profiles of an empty warehouse's first load are profiles of the
    clean rows, so both sides are planned from the extracts.
    """
    m = _model(spark, bronze_dir)
    parts = []
    for source in DIMENSIONS:
        parts.append(profile(source, m.bronze[source], m.run_date, "Before"))
        parts.append(profile(source, m.dimension(source), m.run_date, "After"))
    parts.append(profile("sales_order_header", m.bronze["sales_order_header"], m.run_date, "Before"))
    parts.append(profile("sales_order_header", m.fact(), m.run_date, "After"))
    metrics = union_all(parts)
    return quality.profile_before_after(metrics)


# -- quality ---------------------------------------------------------------


def validate_bronze_schema(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Each bronze column against its extract's declared name and type."""
    return quality.validate_bronze_schema(spark, read_all_bronze(spark, bronze_dir))


def constraint_violations(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per silver table and rule, the cleaned rows the warehouse would reject."""
    return quality.constraint_violations(read_all_bronze(spark, bronze_dir), _today())


def orphan_foreign_keys(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Fact rows and keys pointing at no dimension row, per relation."""
    return quality.orphan_foreign_keys(_model(spark, bronze_dir).tables())


def rejected_rows_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every bronze row that reaches no silver table, with its reason."""
    return quality.rejected_rows_report(read_all_bronze(spark, bronze_dir), _today())


# -- reports over FactSales ------------------------------------------------


def _fact(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _model(spark, bronze_dir).fact()


def sales_summary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders and money totals per order year and territory."""
    m = _model(spark, bronze_dir)
    return reports.sales_summary(m.fact(), m.dimension("sales_territory"))


def monthly_revenue_by_territory(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders and revenue per month and territory."""
    return reports.monthly_revenue_by_territory(_fact(spark, bronze_dir))


def revenue_pivot_year_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Revenue per year with one column per calendar month."""
    return reports.revenue_pivot_year_month(_fact(spark, bronze_dir))


def top_stores_per_territory(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The five highest-revenue stores of each territory."""
    m = _model(spark, bronze_dir)
    return reports.top_stores_per_territory(m.fact(), m.dimension("store"))


def top_accounts_by_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The hundred highest-revenue customer accounts."""
    return reports.top_accounts_by_revenue(_fact(spark, bronze_dir))


def running_revenue_by_territory(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Monthly and cumulative revenue per territory."""
    return reports.running_revenue_by_territory(_fact(spark, bronze_dir))


def monthly_revenue_growth(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Month-over-month revenue growth over a gap-free calendar."""
    return reports.monthly_revenue_growth(_fact(spark, bronze_dir))


def account_rfm_scores(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Recency, frequency and revenue scores of every account."""
    return reports.account_rfm_scores(_fact(spark, bronze_dir))


def account_order_gaps(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Days since each account's previous order."""
    return reports.account_order_gaps(_fact(spark, bronze_dir))


def account_first_last_order(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """First and last order, orders, revenue and active months per account."""
    return reports.account_first_last_order(_fact(spark, bronze_dir))


def repeat_purchase_share(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Share of accounts per territory that ordered more than once."""
    return reports.repeat_purchase_share(_fact(spark, bronze_dir))


def cohort_retention(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Monthly retention of accounts by the month of their first order."""
    return reports.cohort_retention(_fact(spark, bronze_dir))


def late_shipments(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Share of shipped orders that left after their due date, per ship method and year."""
    return reports.late_shipments(_fact(spark, bronze_dir))


def order_total_mismatch(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders whose total due differs from subtotal plus tax plus freight."""
    return reports.order_total_mismatch(_fact(spark, bronze_dir))


def order_date_anomalies(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders whose dates contradict each other or their status."""
    return reports.order_date_anomalies(_fact(spark, bronze_dir))


def expired_card_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders paid with a card that expired before the order month."""
    m = _model(spark, bronze_dir)
    return reports.expired_card_orders(m.fact(), m.dimension("credit_card"))


def persons_without_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """People in DimPerson who appear on no order."""
    m = _model(spark, bronze_dir)
    return reports.persons_without_orders(m.fact(), m.dimension("person"))


def stores_without_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Stores in DimStore that have no order."""
    m = _model(spark, bronze_dir)
    return reports.stores_without_orders(m.fact(), m.dimension("store"))


def bill_ship_address_split(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Share of orders shipped somewhere other than the billing address, per territory."""
    return reports.bill_ship_address_split(_fact(spark, bronze_dir))


def approx_order_value_quantiles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of order totals per territory."""
    return reports.approx_order_value_quantiles(_fact(spark, bronze_dir))


def approx_heavy_accounts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Accounts holding at least one percent of all orders."""
    return reports.approx_heavy_accounts(_fact(spark, bronze_dir))


def revenue_by_sales_person(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders and revenue per sales person over current order versions."""
    m = _model(spark, bronze_dir)
    return reports.revenue_by_sales_person(_current(m.bronze["sales_order_header"]), m.dimension("person"))


def online_vs_reseller_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Online against reseller orders, revenue and order value per year."""
    return reports.online_vs_reseller_revenue(current_order_snapshot(spark, bronze_dir))


# -- reports over the gold view --------------------------------------------


def _view(spark: SparkSession, bronze_dir: str, lookups: list[str]) -> DataFrame:
    return gold.full_view(_model(spark, bronze_dir).tables(), lookups)


def revenue_by_city(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders and revenue per billing city."""
    return gold.revenue_by_city(_view(spark, bronze_dir, ["bill_to"]))


def sales_by_currency(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders and subtotal per foreign currency of the order's rate."""
    return gold.sales_by_currency(_view(spark, bronze_dir, ["currency_rate"]))


def sales_rollup_territory_group(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Revenue by territory group and territory with subtotals and a grand total."""
    return gold.sales_rollup_territory_group(_view(spark, bronze_dir, ["territory"]))


def sales_cube_ship_method_status(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders and revenue for every ship method and status combination with all subtotals."""
    return gold.sales_cube_ship_method_status(_view(spark, bronze_dir, ["ship_method"]))


# -- exchange rates --------------------------------------------------------


def _rates(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _model(spark, bronze_dir).dimension("currency_rate")


def duplicate_currency_rates(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Days on which a currency has more than one rate row."""
    return currency.duplicate_currency_rates(_rates(spark, bronze_dir))


def daily_rates_filled(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """A gap-free daily rate series per currency, gaps filled with the last known rate."""
    return currency.daily_rates_filled(_rates(spark, bronze_dir))


def currency_rate_gaps(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Runs of missing days in each currency's rate series."""
    return currency.currency_rate_gaps(_rates(spark, bronze_dir))


def currency_rate_monthly(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Monthly rate statistics per currency."""
    return currency.currency_rate_monthly(_rates(spark, bronze_dir))


# -- landing ---------------------------------------------------------------


def land_bronze_snapshots(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Land the nine extracts as snapshots under a fresh landing folder; return the manifest records."""
    root = new_work_dir(spark, "landing")
    return _land(spark, read_all_bronze(spark, bronze_dir), root, _today())


# -- order arrival checks --------------------------------------------------


def late_arriving_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders first extracted a month or more after they were placed."""
    return reports.late_arriving_orders(read_bronze(spark, bronze_dir, "sales_order_header"))


def territory_order_mismatch(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Current orders whose header territory or account disagrees with the customer's."""
    return reports.territory_order_mismatch(
        current_order_snapshot(spark, bronze_dir), read_bronze(spark, bronze_dir, "sales_customer")
    )


def quarantined_rows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Cleaned rows a refresh would quarantine, with the broken rule and the row itself."""
    return quality.quarantined_rows(read_all_bronze(spark, bronze_dir), _today())


def customer_type_mix(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders and revenue of individuals, stores and store contacts."""
    return reports.customer_type_mix(_fact(spark, bronze_dir))


def revenue_by_card_type(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders and revenue by credit card type."""
    return gold.revenue_by_card_type(_view(spark, bronze_dir, ["credit_card"]))


def order_status_summary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders and revenue per order status."""
    return reports.order_status_summary(_fact(spark, bronze_dir))


def sales_by_person_type(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders and revenue by the buying person's type."""
    return gold.sales_by_person_type(_view(spark, bronze_dir, ["person"]))


def revenue_in_currencies(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Monthly revenue in every currency of the rate table, at the last rate known on each order's date."""
    return currency.revenue_in_currencies(_fact(spark, bronze_dir), _rates(spark, bronze_dir))


def similar_store_names(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Pairs of stores whose names differ by a typing error, for review before the next refresh."""
    return stores.similar_store_names(read_bronze(spark, bronze_dir, "store"))


def reconcile_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Why the reporting view shows less revenue than the source holds, per year."""
    m = _model(spark, bronze_dir)
    return quality.reconcile_revenue(m.bronze["sales_order_header"], m.bronze["sales_customer"], m.store_map())
