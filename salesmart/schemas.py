"""Declared shapes of the bronze extracts and the silver warehouse tables.

Bronze schemas are what each extract delivers (money, dates and times arrive
as strings because the extract turns logical types off). Silver schemas are
the warehouse's declared columns, primary keys and constraints; one spec per
table drives conforming, constraint checks and upserts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Bronze table names (as landed) in extract order, with the source name each
# snapshot is published under.
BRONZE_TABLES = [
    "address",
    "credit_card",
    "sales_territory",
    "ship_method",
    "store",
    "person",
    "currency_rate",
    "sales_customer",
    "sales_order_header",
]

SOURCE_NAMES = {
    "address": "Address",
    "credit_card": "CreditCard",
    "sales_territory": "SalesTerritory",
    "ship_method": "ShipMethod",
    "store": "Store",
    "person": "Person",
    "currency_rate": "CurrencyRate",
    "sales_customer": "Customer",
    "sales_order_header": "SalesOrderHeader",
}

# Expected bronze columns and Spark types of each extract.
BRONZE_SCHEMAS = {
    "address": "AddressID bigint, AddressLine1 string, AddressLine2 string, City string, "
    "StateProvinceID int, PostalCode string, ModifiedDate string",
    "credit_card": "CreditCardID bigint, CardType string, CardNumber string, ExpMonth int, "
    "ExpYear int, ModifiedDate string",
    "sales_territory": "TerritoryID int, Name string, CountryRegionCode string, `Group` string, "
    "SalesYTD string, SalesLastYear string, CostYTD string, CostLastYear string, "
    "rowguid string, ModifiedDate string",
    "ship_method": "ShipMethodID int, Name string, ShipBase string, ShipRate string, "
    "rowguid string, ModifiedDate string",
    "store": "BusinessEntityID bigint, Name string, SalesPersonID bigint, Demographics string, "
    "rowguid string, ModifiedDate string",
    "person": "BusinessEntityID bigint, PersonType string, NameStyle boolean, Title string, "
    "FirstName string, MiddleName string, LastName string, Suffix string, "
    "EmailPromotion int, ModifiedDate string",
    "currency_rate": "CurrencyRateID bigint, CurrencyRateDate string, FromCurrencyCode string, "
    "ToCurrencyCode string, AverageRate string, EndOfDayRate string, ModifiedDate string",
    "sales_customer": "CustomerID bigint, PersonID bigint, StoreID bigint, TerritoryID int, "
    "AccountNumber string, rowguid string, ModifiedDate string",
    "sales_order_header": "SalesOrderID bigint, RevisionNumber int, OrderDate string, "
    "DueDate string, ShipDate string, Status int, OnlineOrderFlag boolean, "
    "SalesOrderNumber string, PurchaseOrderNumber string, AccountNumber string, "
    "CustomerID bigint, SalesPersonID bigint, TerritoryID int, BillToAddressID bigint, "
    "ShipToAddressID bigint, ShipMethodID int, CreditCardID bigint, "
    "CreditCardApprovalCode string, CurrencyRateID bigint, SubTotal string, TaxAmt string, "
    "Freight string, TotalDue string, Comment string, rowguid string, ModifiedDate string, "
    "ExtractedAt timestamp_ntz",
}


def bronze_schema(table: str) -> T.StructType:
    return T._parse_datatype_string(BRONZE_SCHEMAS[table])


@dataclass(frozen=True)
class SilverTable:
    """A warehouse table: its columns, primary key and constraints."""

    name: str
    ddl: str
    key: str
    not_null: tuple[str, ...] = ()
    # Maximum characters for string columns; any string column not listed
    # here is limited to the default VARCHAR length.
    max_lengths: dict[str, int] = field(default_factory=dict)
    default_max_length: int = 255

    @property
    def schema(self) -> T.StructType:
        return T._parse_datatype_string(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def string_limits(self) -> dict[str, int]:
        return {
            f.name: self.max_lengths.get(f.name, self.default_max_length)
            for f in self.schema.fields
            if isinstance(f.dataType, T.StringType)
        }


DIM_ADDRESS = SilverTable(
    "DimAddress",
    "AddressID bigint, AddressLine1 string, AddressLine2 string, City string, "
    "StateProvinceID int, PostalCode string, ModifiedDate date",
    key="AddressID",
    not_null=("AddressLine1",),
)
DIM_CREDIT_CARD = SilverTable(
    "DimCreditCard",
    "CreditCardID bigint, CardType string, CardNumber string, ExpMonth int, ExpYear int, "
    "ModifiedDate date",
    key="CreditCardID",
    not_null=("CardType", "CardNumber"),
)
DIM_TERRITORY = SilverTable(
    "DimTerritory",
    "TerritoryID bigint, Name string, CountryRegionCode string, `Group` string, "
    "SalesYTD decimal(20,4), SalesLastYear decimal(20,4), CostYTD decimal(20,4), "
    "CostLastYear decimal(20,4), ModifiedDate date",
    key="TerritoryID",
    not_null=("Name",),
    max_lengths={"CountryRegionCode": 2},
)
DIM_SHIP_METHOD = SilverTable(
    "DimShipMethod",
    "ShipMethodID bigint, Name string, ShipBase decimal(10,4), ShipRate decimal(10,4), "
    "ModifiedDate date",
    key="ShipMethodID",
)
DIM_STORE = SilverTable(
    "DimStore",
    "BusinessEntityID bigint, Name string, ModifiedDate date",
    key="BusinessEntityID",
)
DIM_PERSON = SilverTable(
    "DimPerson",
    "BusinessEntityID bigint, PersonType string, Title string, FirstName string, "
    "MiddleName string, LastName string, Suffix string, EmailPromotion int, ModifiedDate date",
    key="BusinessEntityID",
    not_null=("PersonType",),
    max_lengths={"PersonType": 2},
)
DIM_CURRENCY_RATE = SilverTable(
    "DimCurrencyRate",
    "CurrencyRateID bigint, CurrencyRateDate date, FromCurrencyCode string, "
    "ToCurrencyCode string, AverageRate decimal(10,4), EndOfDayRate decimal(10,4), "
    "ModifiedDate date",
    key="CurrencyRateID",
)
FACT_SALES = SilverTable(
    "FactSales",
    "SalesOrderID bigint, PersonID bigint, StoreID bigint, TerritoryID bigint, "
    "BillToAddressID bigint, ShipToAddressID bigint, ShipMethodID bigint, CreditCardID bigint, "
    "CurrencyRateID bigint, AccountNumber string, OrderDate date, DueDate date, ShipDate date, "
    "Status int, SubTotal decimal(10,4), TaxAmt decimal(10,4), Freight decimal(10,4), "
    "TotalDue decimal(10,4), ModifiedDate date",
    key="SalesOrderID",
)

SILVER_TABLES = {
    t.name: t
    for t in (
        DIM_ADDRESS,
        DIM_CREDIT_CARD,
        DIM_TERRITORY,
        DIM_SHIP_METHOD,
        DIM_STORE,
        DIM_PERSON,
        DIM_CURRENCY_RATE,
        FACT_SALES,
    )
}

# Metrics log of every profile run.
METRICS_DDL = (
    "TableName string, Status string, Entity string, Instance string, Name string, "
    "Value decimal(20,4), CreatedAt date"
)
METRICS_COLUMNS = ["TableName", "Status", "Entity", "Instance", "Name", "Value", "CreatedAt"]
