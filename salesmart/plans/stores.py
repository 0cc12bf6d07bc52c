"""Review of duplicate business keys: store groups, key chains, repeated card numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import duplicate_rows, reduce_key_map, resolve_key_chains
from salesmart.plans.silver import clean_store_name, store_duplicate_map


def store_duplicate_groups(store: DataFrame) -> DataFrame:
    """Every member of each cleaned-name group of two or more stores, survivors included."""
    named = store.select("BusinessEntityID", clean_store_name("Name").alias("Name"), F.col("Name").alias("raw_name"))
    members = duplicate_rows(named, "BusinessEntityID", "Name", null_group=True)
    return members.select("BusinessEntityID", "Name", "raw_name", "group_size", "smallest")


def store_key_closure(chain_map: DataFrame) -> DataFrame:
    """Each mapped store's final survivor and the number of mappings followed.

    ``chain_map`` holds ``(BusinessEntityID, smallest)`` rows recorded over many
    runs, where a survivor of one run may itself be replaced in a later run.
    """
    edges = chain_map.select("BusinessEntityID", F.col("smallest").alias("parent")).distinct()
    resolved = resolve_key_chains(edges, "BusinessEntityID", "parent")
    return resolved.select("BusinessEntityID", "survivor", F.col("hops").cast("int").alias("hops"))


def duplicate_card_numbers(credit_card: DataFrame) -> DataFrame:
    """Card numbers (compared exactly) held by two or more rows of the raw extract."""
    repeated = credit_card.where("CardNumber is not null").groupBy("CardNumber").count().where("count > 1")
    return (
        credit_card.join(repeated.select("CardNumber"), "CardNumber", "left_semi")
        .groupBy("CardNumber")
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.min("CreditCardID").alias("smallest_id"),
            F.sort_array(F.collect_list("CreditCardID")).alias("card_ids"),
        )
    )


def store_survivor_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Stores of ``previous`` that another key stands for once ``current`` was refreshed too.

    The archive keeps the duplicate maps of both refreshes, and the least key
    recorded for a store in any of them stands for it.
    """
    first = store_duplicate_map(previous).select("BusinessEntityID", "smallest")
    both = first.union(store_duplicate_map(current).select("BusinessEntityID", "smallest"))
    before = reduce_key_map(first).withColumnRenamed("smallest", "_before")
    after = reduce_key_map(both).withColumnRenamed("smallest", "_after")
    return (
        previous.select("BusinessEntityID").distinct()
        .join(after, "BusinessEntityID")  # a store that is in no map stands for itself, before and after
        .join(before, "BusinessEntityID", "left")
        .select("BusinessEntityID", F.coalesce("_before", "BusinessEntityID").alias("previous_survivor"), F.col("_after").alias("current_survivor"))
        .where("previous_survivor != current_survivor")
    )


def snapshot_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows added, removed or changed between two snapshots with the same columns, unique by ``key``.

    ``changed_columns`` names the columns that differ, in table order. Values are
    compared exactly, and NULL only equals NULL.
    """
    old = before.select(F.col(key).alias("_old"), F.struct(*before.columns).alias("o"))
    new = after.select(F.col(key).alias("_new"), F.struct(*before.columns).alias("n"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"o.`{c}`").eqNullSafe(F.col(f"n.`{c}`")), F.lit(c)) for c in before.columns)))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return (
        old.join(new, F.col("_old") == F.col("_new"), "full_outer")
        .select(F.coalesce("_old", "_new").alias(key), change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"))
        .where("changed_columns is null or size(changed_columns) > 0")
    )


def _shortened(name: Column) -> Column:
    """Hashes of the name with none, one or two of its characters left out."""
    end = F.length(name) + 1

    def without(text: Column, place: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))

    # A place behind the last character leaves out nothing.
    each = F.transform(F.sequence(F.lit(1), end), lambda i: F.transform(F.sequence(i, end), lambda j: F.xxhash64(without(without(name, j), i))))
    return F.array_distinct(F.flatten(each))


def similar_store_names(store: DataFrame) -> DataFrame:
    """Pairs of stores whose cleaned names differ in one or two characters, whatever their case.

    Names that close share a text once two characters at most are left out of each, so they are
    joined on those texts and then compared. Only close names meet, also where many names share
    their words. Stores of one name count as the one with the smallest id; NULL names take no part.
    """
    cleaned = store.select("BusinessEntityID", clean_store_name("Name").alias("Name")).where(F.col("Name").isNotNull())
    names = cleaned.groupBy("Name").agg(F.min("BusinessEntityID").alias("BusinessEntityID"))
    keyed = names.withColumn("shared", F.explode(_shortened(F.lower("Name"))))
    other = keyed.select(F.col("BusinessEntityID").alias("similar_id"), F.col("Name").alias("similar_name"), "shared")
    distance = F.levenshtein(F.lower("Name"), F.lower("similar_name"), 2)
    pairs = keyed.join(other, "shared").where(F.col("BusinessEntityID") < F.col("similar_id")).drop("shared").distinct()
    return pairs.withColumn("distance", distance).where("distance between 1 and 2").select(
        "BusinessEntityID", "Name", "similar_id", "similar_name", "distance"
    )
