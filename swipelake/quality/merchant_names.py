"""Resolve misspelled or suffixed merchant names against the merchant lookup list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.operators.joins import join_lookup
from swipelake.operators.similarity import find_fuzzy_matches
from swipelake.session import checkpoint


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name, removing any branch suffix (" #12", " / Mall")."""
    return F.trim(F.lower(F.split(name, " #| / ", 2)[0]))


def resolve_merchant_names(raw_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Match each distinct merchant name to the closest name in the single-column ``lookup_df``.

    Matching uses the edit distance between normalized names, up to a maximum of two. Ties go to
    the original name if it is in the lookup, and otherwise to the first name in sort order.
    """
    name_counts_df = checkpoint(
        raw_df.filter(F.isnotnull("merch_name"))
        .groupBy("merch_name")
        .agg(
            F.count("*").alias("txn_count"),
            normalize_name(F.col("merch_name")).alias("form"),
        )
    )
    lookup_df = checkpoint(
        lookup_df.toDF("merch_name")
        .distinct()
        .withColumn("target", normalize_name(F.col("merch_name")))
    )
    canonical_names_df = lookup_df.groupBy("target").agg(
        F.min("merch_name").alias("name")
    )
    exact_matches_df = canonical_names_df.select(
        F.col("target").alias("form"),
        F.struct(F.lit(0).alias("edits"), "name").alias("nearest"),
    )
    unmatched_df = (
        name_counts_df.select("form")
        .distinct()
        .join(exact_matches_df, "form", "left_anti")
    )
    best_matches_df = exact_matches_df.unionByName(
        find_fuzzy_matches(unmatched_df, lookup_df.select("target"))
        .join(canonical_names_df, "target")
        .groupBy(F.col("probe").alias("form"))
        .agg(F.min(F.struct("edits", "name")).alias("nearest"))
    )
    self_matches_df = lookup_df.select(
        "merch_name", F.col("merch_name").alias("itself")
    )
    return join_lookup(
        name_counts_df.join(self_matches_df, "merch_name", "left"),
        best_matches_df,
        ["form"],
    ).select(
        "merch_name",
        "txn_count",
        F.coalesce("itself", "nearest.name").alias("listed_name"),
        F.col("nearest.edits").alias("edit_count"),
    )
