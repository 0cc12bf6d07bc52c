"""Exchange-rate series checks over DimCurrencyRate.

All reports work on the USD-based rows with a date; the currency is the
target code trimmed of outer spaces. Windows are partitioned by currency;
rows per currency are bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.asof import latest_up_to


def usd_rates(dim_rates: DataFrame) -> DataFrame:
    return dim_rates.where(
        (F.trim("FromCurrencyCode") == "USD") & F.col("CurrencyRateDate").isNotNull()
    ).withColumn("currency", F.trim("ToCurrencyCode"))


def duplicate_currency_rates(dim_rates: DataFrame) -> DataFrame:
    """Days on which a currency has more than one rate row."""
    return (
        usd_rates(dim_rates)
        .groupBy("currency", F.col("CurrencyRateDate").alias("rate_date"))
        .agg(
            F.count(F.lit(1)).alias("rows_count"),
            F.sort_array(F.collect_list("CurrencyRateID")).alias("rate_ids"),
            F.min("AverageRate").alias("min_rate"),
            F.max("AverageRate").alias("max_rate"),
        )
        .where(F.col("rows_count") > 1)
    )


def daily_rates_filled(dim_rates: DataFrame) -> DataFrame:
    """A gap-free daily series per currency; a missing day takes the last known day's row.

    The source row of a day with several rows is the one with the largest
    CurrencyRateID; NULL rates are carried as they are.
    """
    rates = usd_rates(dim_rates)
    per_day = rates.groupBy("currency", "CurrencyRateDate").agg(
        F.max_by(F.struct("AverageRate", "EndOfDayRate"), "CurrencyRateID").alias("_r")
    )
    bounds = per_day.groupBy(F.col("currency").alias("_cur")).agg(
        F.min("CurrencyRateDate").alias("lo"), F.max("CurrencyRateDate").alias("hi")
    )
    days = bounds.select("_cur", F.explode(F.sequence("lo", "hi")).alias("rate_date"))
    joined = days.join(
        per_day,
        (days["_cur"] == per_day["currency"]) & (days["rate_date"] == per_day["CurrencyRateDate"]),
        "left",
    )
    w = Window.partitionBy("_cur").orderBy("rate_date").rowsBetween(Window.unboundedPreceding, 0)
    src = F.last(
        F.when(F.col("CurrencyRateDate").isNotNull(), F.struct(F.col("CurrencyRateDate").alias("d"), "_r")),
        ignorenulls=True,
    ).over(w)
    filled = joined.select("rate_date", F.col("_cur").alias("currency"), src.alias("_s"))
    return filled.select(
        "rate_date",
        "currency",
        F.col("_s.d").alias("source_date"),
        (F.col("_s.d") < F.col("rate_date")).alias("filled"),
        F.col("_s._r.AverageRate").alias("AverageRate"),
        F.col("_s._r.EndOfDayRate").alias("EndOfDayRate"),
    )


def currency_rate_gaps(dim_rates: DataFrame) -> DataFrame:
    """Maximal runs of missing days strictly between a currency's first and last day."""
    days = usd_rates(dim_rates).select("currency", F.col("CurrencyRateDate").alias("d")).distinct()
    w = Window.partitionBy("currency").orderBy("d")
    nxt = days.withColumn("_next", F.lead("d").over(w))
    gaps = nxt.where(F.datediff("_next", "d") > 1)
    return gaps.select(
        "currency",
        F.date_add("d", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "d") - 1).cast("int").alias("days"),
    )


def currency_rate_monthly(dim_rates: DataFrame) -> DataFrame:
    return (
        usd_rates(dim_rates)
        .groupBy("currency", F.trunc("CurrencyRateDate", "month").alias("rate_month"))
        .agg(
            F.count_distinct("CurrencyRateDate").alias("days"),
            F.avg(F.col("AverageRate").cast("double")).alias("avg_rate"),
            F.min("EndOfDayRate").alias("min_eod"),
            F.max("EndOfDayRate").alias("max_eod"),
        )
    )


def revenue_in_currencies(fact: DataFrame, dim_rates: DataFrame) -> DataFrame:
    """Monthly revenue in every currency that has rates, each order at the last rate known on its date.

    ``orders`` have a date and an amount, and ``converted`` of them a rate. Orders of one day share
    their rate, so the fact is added up by day before any rate is looked up.
    """
    rates = usd_rates(dim_rates).select("currency", F.col("CurrencyRateDate").alias("day"), "AverageRate", "CurrencyRateID")
    priced = fact.where(F.col("OrderDate").isNotNull() & F.col("TotalDue").isNotNull())
    days = priced.groupBy(F.col("OrderDate").alias("day")).agg(F.count("*").alias("orders"), F.sum("TotalDue").cast("decimal(20,4)").alias("amount"))
    currencies = rates.agg(F.collect_set("currency").alias("c")).scalar()
    wanted = days.withColumn("currency", F.explode(currencies))
    latest = latest_up_to(wanted.select("currency", "day"), rates, "currency", "day", "CurrencyRateID")
    rate = F.col("latest.AverageRate")
    return wanted.join(latest, ["currency", "day"]).groupBy(F.trunc("day", "month").alias("order_month"), "currency").agg(
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum(F.when(rate.isNotNull(), F.col("orders"))), F.lit(0)).alias("converted"),
        F.sum(F.col("amount") * rate).cast("decimal(31,8)").alias("revenue"),
    )
