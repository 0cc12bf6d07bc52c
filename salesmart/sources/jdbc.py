"""Relational sources and targets over JDBC.

Connection settings (URL, user, password, driver) always come from the
caller. Extracts read in parallel when a numeric partition column and bounds
are given; each task then reads one key range over its own connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column lists of the source extracts: Address and Person name their columns,
# the other seven tables are extracted whole.
EXTRACT_QUERIES = {
    "address": "SELECT AddressID, AddressLine1, AddressLine2, City, StateProvinceID, PostalCode, ModifiedDate FROM Person.Address",
    "credit_card": "SELECT * FROM Sales.CreditCard",
    "sales_territory": "SELECT * FROM Sales.SalesTerritory",
    "ship_method": "SELECT * FROM Purchasing.ShipMethod",
    "store": "SELECT * FROM Sales.Store",
    "person": "SELECT BusinessEntityID, PersonType, NameStyle, Title, FirstName, MiddleName, LastName, Suffix, EmailPromotion, ModifiedDate FROM Person.Person",
    "currency_rate": "SELECT * FROM Sales.CurrencyRate",
    "sales_customer": "SELECT * FROM Sales.Customer",
    "sales_order_header": "SELECT * FROM Sales.SalesOrderHeader",
}

# Primary key of each extract, used to split a parallel read into key ranges.
EXTRACT_KEYS = {
    "address": "AddressID",
    "credit_card": "CreditCardID",
    "sales_territory": "TerritoryID",
    "ship_method": "ShipMethodID",
    "store": "BusinessEntityID",
    "person": "BusinessEntityID",
    "currency_rate": "CurrencyRateID",
    "sales_customer": "CustomerID",
    "sales_order_header": "SalesOrderID",
}


def jdbc_query_extract(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read the result of ``query``; in parallel key ranges when a partition column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size).options(**properties)
    if partition_column:
        reader = (
            reader.option("dbtable", f"({query}) extract")
            .option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    else:
        reader = reader.option("query", query)
    return reader.load()


def extract_source_tables(
    spark: SparkSession, url: str, properties: dict[str, str], key_bounds: dict[str, tuple[int, int]], num_partitions: int
) -> dict[str, DataFrame]:
    """All nine extracts, each split into key ranges when its bounds are known."""
    out = {}
    for table, query in EXTRACT_QUERIES.items():
        bounds = key_bounds.get(table)
        if bounds:
            out[table] = jdbc_query_extract(
                spark, url, query, properties, EXTRACT_KEYS[table], bounds[0], bounds[1], num_partitions
            )
        else:
            out[table] = jdbc_query_extract(spark, url, query, properties)
    return out


def jdbc_table_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read a whole warehouse table."""
    return spark.read.jdbc(url, table, properties=properties)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Append rows to a warehouse table, in batched inserts from every task."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Replace a warehouse table's content with ``df``.

    Rows are written into a staging table named ``<table>_staging`` first;
    the caller's database then swaps it in (for example with a rename inside
    one transaction), so readers of ``table`` never see a half-written table.
    """
    df.write.option("batchsize", batch_size).option("truncate", "true").jdbc(
        url, f"{table}_staging", mode="overwrite", properties=properties
    )
