"""Bronze to silver: one cleaning spec per warehouse table.

Each dimension is cleaned in three steps, in this order: column cleaning
(``prepare``), a row filter (``keep``, with the reason a dropped row is
reported under) and a dedup on a business value that keeps the smallest
primary key. Constraint quarantine and the upsert follow in the load. The
fact is built from the current version of each order and its customer, with
store keys repaired through the duplicate-store map.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import schemas as S
from salesmart.functions.cleaning import (
    cast_date,
    cast_decimal,
    clamp_range,
    fill_default,
    stamp_load_date,
    title_case,
    trim_text,
    upper_case,
)
from salesmart.operators.keys import dedup_by_key, duplicate_key_map, remap_foreign_key
from salesmart.operators.upsert import one_row_per_key
from salesmart.plans.orders import current_order_snapshot


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def conform_to_schema(
    df: DataFrame, spec: S.SilverTable, exprs: dict[str, Column] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the table's declared columns in order, cast to their declared types.

    ``exprs`` supplies cleaning expressions for some columns; the others are
    taken as they are. Columns named in ``keep`` follow unchanged.
    """
    exprs = exprs or {}
    out = []
    for f in spec.schema.fields:
        expr = exprs.get(f.name, _c(f.name))
        out.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*out, *keep)


def prepare_address(raw: DataFrame, run_date: _dt.date) -> DataFrame:
    """Trim and title-case the lines and city; ModifiedDate becomes the load date."""
    exprs = {c: title_case(trim_text(c)) for c in ("AddressLine1", "AddressLine2", "City")}
    exprs["ModifiedDate"] = stamp_load_date(run_date)
    return conform_to_schema(raw, S.DIM_ADDRESS, exprs)


def prepare_credit_card(raw: DataFrame, run_date: _dt.date) -> DataFrame:
    """Title-case CardType (untrimmed), clamp ExpMonth to 1..12, type ModifiedDate."""
    return conform_to_schema(
        raw,
        S.DIM_CREDIT_CARD,
        {
            "CardType": title_case("CardType"),
            "ExpMonth": clamp_range("ExpMonth", 1, 12),
            "ModifiedDate": cast_date("ModifiedDate"),
        },
    )


def prepare_territory(raw: DataFrame, run_date: _dt.date) -> DataFrame:
    """Trim names and codes, title-case Name and Group, upper-case the code, type money."""
    exprs = {
        "Name": title_case(trim_text("Name")),
        "CountryRegionCode": upper_case(trim_text("CountryRegionCode")),
        "Group": title_case(trim_text("Group")),
        "ModifiedDate": cast_date("ModifiedDate"),
    }
    for c in ("SalesYTD", "SalesLastYear", "CostYTD", "CostLastYear"):
        exprs[c] = cast_decimal(c, 20, 4)
    return conform_to_schema(raw, S.DIM_TERRITORY, exprs)


def prepare_ship_method(raw: DataFrame, run_date: _dt.date) -> DataFrame:
    """Trim and upper-case Name; ShipBase and ShipRate as DECIMAL(10,4)."""
    return conform_to_schema(
        raw,
        S.DIM_SHIP_METHOD,
        {
            "Name": upper_case(trim_text("Name")),
            "ShipBase": cast_decimal("ShipBase", 10, 4),
            "ShipRate": cast_decimal("ShipRate", 10, 4),
            "ModifiedDate": cast_date("ModifiedDate"),
        },
    )


def clean_store_name(c: Column | str) -> Column:
    """The store name duplicates are matched on: trimmed, then title-cased."""
    return title_case(trim_text(c))


def prepare_store(raw: DataFrame, run_date: _dt.date) -> DataFrame:
    return conform_to_schema(
        raw, S.DIM_STORE, {"Name": clean_store_name("Name"), "ModifiedDate": cast_date("ModifiedDate")}
    )


def prepare_person(raw: DataFrame, run_date: _dt.date) -> DataFrame:
    """Default and upper-case PersonType, default Title, title-case names; nothing is trimmed."""
    exprs = {
        "PersonType": upper_case(fill_default("PersonType", "OT")),
        "Title": title_case(fill_default("Title", "Mx.")),
        "ModifiedDate": cast_date("ModifiedDate"),
    }
    for c in ("FirstName", "MiddleName", "LastName", "Suffix"):
        exprs[c] = title_case(c)
    return conform_to_schema(raw, S.DIM_PERSON, exprs)


def prepare_currency_rate(raw: DataFrame, run_date: _dt.date) -> DataFrame:
    """Type dates and rates; upper-case the codes without trimming."""
    return conform_to_schema(
        raw,
        S.DIM_CURRENCY_RATE,
        {
            "CurrencyRateDate": cast_date("CurrencyRateDate"),
            "FromCurrencyCode": upper_case("FromCurrencyCode"),
            "ToCurrencyCode": upper_case("ToCurrencyCode"),
            "AverageRate": cast_decimal("AverageRate", 10, 4),
            "EndOfDayRate": cast_decimal("EndOfDayRate", 10, 4),
            "ModifiedDate": cast_date("ModifiedDate"),
        },
    )


@dataclass(frozen=True)
class DimensionSpec:
    """How one bronze extract becomes one dimension."""

    source: str
    table: S.SilverTable
    prepare: Callable[[DataFrame, _dt.date], DataFrame]
    # Rows failing ``keep`` are dropped and reported under ``keep_reason``.
    keep: Callable[[], Column] | None = None
    keep_reason: str | None = None
    dedup_on: tuple[str, ...] = ()

    def filtered(self, raw: DataFrame, run_date: _dt.date) -> DataFrame:
        df = self.prepare(raw, run_date)
        return df.where(self.keep()) if self.keep else df

    def transform(self, raw: DataFrame, run_date: _dt.date) -> DataFrame:
        """Cleaned rows before constraint quarantine."""
        df = self.filtered(raw, run_date)
        return dedup_by_key(df, self.table.key, self.dedup_on) if self.dedup_on else df


DIMENSIONS = {
    "address": DimensionSpec(
        "address",
        S.DIM_ADDRESS,
        prepare_address,
        keep=lambda: F.col("AddressLine1").isNotNull(),
        keep_reason="null_address_line1",
    ),
    "credit_card": DimensionSpec(
        "credit_card",
        S.DIM_CREDIT_CARD,
        prepare_credit_card,
        keep=lambda: F.coalesce(F.length("CardNumber") == 14, F.lit(False)),
        keep_reason="card_number_length",
        dedup_on=("CardNumber",),
    ),
    "sales_territory": DimensionSpec("sales_territory", S.DIM_TERRITORY, prepare_territory, dedup_on=("Name",)),
    "ship_method": DimensionSpec("ship_method", S.DIM_SHIP_METHOD, prepare_ship_method, dedup_on=("Name",)),
    "store": DimensionSpec("store", S.DIM_STORE, prepare_store, dedup_on=("Name",)),
    "person": DimensionSpec("person", S.DIM_PERSON, prepare_person),
    "currency_rate": DimensionSpec("currency_rate", S.DIM_CURRENCY_RATE, prepare_currency_rate),
}


def dim_address(raw: DataFrame, run_date: _dt.date) -> DataFrame:
    """DimAddress rows: lines and city trimmed and title-cased, NULL first lines dropped, load date stamped."""
    return DIMENSIONS["address"].transform(raw, run_date)


def dim_credit_card(raw: DataFrame, run_date: _dt.date) -> DataFrame:
    """DimCreditCard rows: 14-character numbers only, one card per number (smallest id)."""
    return DIMENSIONS["credit_card"].transform(raw, run_date)


def dim_territory(raw: DataFrame, run_date: _dt.date) -> DataFrame:
    """DimTerritory rows: one territory per cleaned name, money as DECIMAL(20,4)."""
    return DIMENSIONS["sales_territory"].transform(raw, run_date)


def dim_ship_method(raw: DataFrame, run_date: _dt.date) -> DataFrame:
    """DimShipMethod rows: one method per cleaned upper-case name, rates as DECIMAL(10,4)."""
    return DIMENSIONS["ship_method"].transform(raw, run_date)


def dim_store(raw: DataFrame, run_date: _dt.date) -> DataFrame:
    """DimStore rows: one store per cleaned name, the smallest BusinessEntityID surviving."""
    return DIMENSIONS["store"].transform(raw, run_date)


def dim_person(raw: DataFrame, run_date: _dt.date) -> DataFrame:
    """DimPerson rows: defaults for PersonType and Title, names title-cased, no dedup."""
    return DIMENSIONS["person"].transform(raw, run_date)


def dim_currency_rate(raw: DataFrame, run_date: _dt.date) -> DataFrame:
    """DimCurrencyRate rows: typed dates and rates, codes upper-cased, no dedup."""
    return DIMENSIONS["currency_rate"].transform(raw, run_date)


def store_duplicate_map(store: DataFrame) -> DataFrame:
    """Map each duplicate store to the smallest BusinessEntityID of its cleaned name.

    Rows ``(BusinessEntityID, Name, smallest)`` for losing stores only; all NULL
    names form one group.
    """
    named = store.select("BusinessEntityID", clean_store_name("Name").alias("Name"))
    return duplicate_key_map(named, "BusinessEntityID", "Name", null_group=True)


_FACT_FROM_ORDER = [
    "SalesOrderID",
    "BillToAddressID",
    "ShipToAddressID",
    "ShipMethodID",
    "CreditCardID",
    "CurrencyRateID",
    "OrderDate",
    "DueDate",
    "ShipDate",
    "Status",
    "SubTotal",
    "TaxAmt",
    "Freight",
    "TotalDue",
    "ModifiedDate",
]
_FACT_FROM_CUSTOMER = ["PersonID", "StoreID", "TerritoryID", "AccountNumber"]


def order_customer_join(orders: DataFrame, customers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Orders with their customer's PersonID, StoreID, TerritoryID and AccountNumber.

    Inner equi-join on CustomerID: orders with a NULL or unknown customer drop
    out. The order's own TerritoryID and AccountNumber are not kept. The
    customer extract is reduced to one row per CustomerID first (it is keyed
    by it), so each order joins at most one customer and the fact's keys stay
    unique by construction. ``keep`` names more order columns to carry along.

    Adaptive execution splits a hot customer only if both sides of the join come straight from a
    shuffle. Reduced customers already lie by CustomerID and would be joined where they are, so the
    join also compares a remainder of the key, which always agrees and has them shuffled for the join.
    """
    o = orders.select("CustomerID", *_FACT_FROM_ORDER, *keep)
    c = one_row_per_key(customers.select("CustomerID", *_FACT_FROM_CUSTOMER), "CustomerID").withColumnRenamed("CustomerID", "_customer")
    same = (F.col("CustomerID") == F.col("_customer")) & (F.col("CustomerID") % 1000 == F.col("_customer") % 1000)
    return o.join(c, same, "inner").drop("_customer")


def _order_types(orders: DataFrame) -> dict[str, Column]:
    """Dates and money of orders that still hold them as text, typed as in FactSales."""
    text = {name for name, kind in orders.dtypes if kind == "string"}
    exprs = {c: cast_date(c) for c in ("OrderDate", "DueDate", "ShipDate", "ModifiedDate")}
    exprs |= {c: cast_decimal(c, 10, 4) for c in ("SubTotal", "TaxAmt", "Freight", "TotalDue")}
    return {c: expr for c, expr in exprs.items() if c in text}


def fact_sales_from_current(
    current: DataFrame, customers: DataFrame, store_map: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """FactSales rows from current order versions (one per SalesOrderID), with the order columns ``keep``.

    Inner join to the customer (orders without one vanish); PersonID, StoreID,
    TerritoryID and AccountNumber come from the customer, everything else from
    the order. StoreID goes one hop through the store map. Dates and money are
    typed; no amount is recomputed. The customer key can be hot (one reseller
    account holding a large share of orders): adaptive execution splits that
    partition of the sort-merge join, and a small customer table is broadcast
    from its measured size.
    """
    joined = order_customer_join(current.withColumns(_order_types(current)), customers, keep)
    return conform_to_schema(remap_foreign_key(joined, "StoreID", store_map, row_key=S.FACT_SALES.key), S.FACT_SALES, keep=keep)


def fact_sales(orders: DataFrame, customers: DataFrame, store_map: DataFrame) -> DataFrame:
    """FactSales rows from the accumulated order extracts, one per SalesOrderID.

    Keys are unique by construction: one current row per order, at most one
    customer per order, and the store remap never adds rows. Dates and money are typed
    before the orders are shuffled, as they are several times smaller than their texts.
    """
    return fact_sales_from_current(current_order_snapshot(orders.withColumns(_order_types(orders))), customers, store_map)
