"""Data profiling and consistency checks for the transaction columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.domain import TRANSACTION_COLUMNS
from swipelake.functions.money import total
from swipelake.functions.periods import cycle_number, txn_month
from swipelake.functions.text import most_frequent
from swipelake.operators.joins import Lookup
from swipelake.sources.lookups import LOOKUP_FIELDS

FIELD_VALUE = ("field_name", "field_value")


def column_profile(
    raw_df: DataFrame, columns: Sequence[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Profile string columns in one scan: null and exact distinct counts, length range and mode."""
    value = F.col("field_value")
    count = F.col("count")
    value_counts_df = (
        raw_df.unpivot([], list(columns), *FIELD_VALUE).groupBy(*FIELD_VALUE).count()
    )
    # Add a zero-count row per column so that every column appears even if the table is empty.
    zero_counts_df = raw_df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(columns))).alias("field_name"), F.lit(0).alias("count")
    )
    return (
        value_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent(value, count).alias("top_value"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )


def unknown_values(raw_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return values missing from their lookup list, with row and distinct job counts."""
    values_df = raw_df.unpivot(["job_id"], list(LOOKUP_FIELDS.values()), *FIELD_VALUE)
    values_df = values_df.filter(F.isnotnull("field_value"))
    known_values_df = lookup_df.select(
        "field_name", F.col("list_value").alias("field_value")
    )
    lookup = Lookup(known_values_df.distinct(), FIELD_VALUE)

    def count_by_value(df: DataFrame) -> DataFrame:
        return df.groupBy(*FIELD_VALUE).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("job_id").alias("job_count"),
        )

    # Broadcast small lookups to filter during the scan; otherwise aggregate by value, then join.
    if lookup.fits_broadcast:
        return count_by_value(lookup.join(values_df, "left_anti"))
    return count_by_value(values_df).join(lookup.rows, list(FIELD_VALUE), "left_anti")


def bill_cycle_consistency(txns: DataFrame) -> DataFrame:
    """Aggregate transactions by month and by offset (0-11 months) to their stated billing cycle."""
    cycle_totals_df = txns.groupBy(txn_month(), "bill_cyc").agg(
        F.count("*").alias("txn_count"), total().alias("total_amount")
    )
    months_ahead = F.pmod(
        cycle_number(F.col("bill_cyc")) - F.month("txn_month"), F.lit(12)
    )
    return cycle_totals_df.groupBy("txn_month", months_ahead.alias("months_ahead")).agg(
        F.sum("txn_count").alias("txn_count"),
        total("total_amount").alias("total_amount"),
    )
