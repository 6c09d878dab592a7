"""Settlement analysis for redelivered transactions.

The standard reports count every delivered row and treat pending rows as revenue. These analyses
group rows by transaction key to measure how reliable those figures are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.domain import APPROVED, DECLINED, PENDING, REVERSED
from swipelake.functions.conditions import has_status, present
from swipelake.functions.money import TOTAL_TYPE, coalesce_zero, ratio, total
from swipelake.functions.periods import HOUR, txn_month
from swipelake.warehouse.redeliveries import (
    TXN_KEY_COLUMNS,
    with_delivery_time,
    with_txn_key_columns,
)


def pending_outcomes(txns: DataFrame, jobs: DataFrame) -> DataFrame:
    """Summarize transactions that were ever Pending by month and ``outcome``.

    The outcome is "approved" if any delivery approved the transaction, else "refused" if any
    declined or reversed it, else "open". Wait time runs from the first pending delivery to the
    first final one, and is null unless both have ledger timestamps, in that order.
    """
    delivered_at = F.unix_seconds("created_at")
    wait_seconds = F.min(
        F.when(has_status(APPROVED, DECLINED, REVERSED), delivered_at)
    ) - F.min(F.when(has_status(PENDING), delivered_at))
    outcome = (
        F.when(F.bool_or(has_status(APPROVED)), "approved")
        .when(F.bool_or(has_status(DECLINED, REVERSED)), "refused")
        .otherwise("open")
    )
    return (
        with_txn_key_columns(with_delivery_time(txns, jobs))
        .filter(present(*TXN_KEY_COLUMNS))
        .groupBy(*TXN_KEY_COLUMNS)
        .agg(
            F.bool_or(has_status(PENDING)).alias("was_pending"),
            outcome.alias("outcome"),
            F.when(wait_seconds >= 0, wait_seconds).alias("wait"),
        )
        .filter("was_pending")
        .groupBy(txn_month("txn_time"), "outcome")
        .agg(
            F.count("*").alias("txn_count"),
            total("amount").alias("total_amount"),
            (F.avg("wait") / HOUR).alias("avg_wait_hours"),
            (F.max("wait") / HOUR).alias("max_wait_hours"),
        )
    )


def revenue_overstatement(txns: DataFrame) -> DataFrame:
    """Compare reported revenue (approved and pending) with adjusted revenue for each category.

    ``superseded`` is revenue from pending rows whose transaction now has a final status, and
    ``repeated`` is revenue from duplicates of a counted row. Rows missing a card, timestamp or
    merchant cannot be deduplicated, so all of them are counted.
    """
    row_counts = (
        with_txn_key_columns(txns)
        .groupBy("merch_cat", *TXN_KEY_COLUMNS)
        .agg(
            F.count_if(has_status(APPROVED, PENDING)).alias("reported"),
            F.when(
                F.bool_or(has_status(APPROVED, DECLINED, REVERSED))
                & present(*TXN_KEY_COLUMNS),
                F.count_if(has_status(PENDING)),
            )
            .otherwise(0)
            .alias("superseded"),
        )
        .filter(F.col("reported") > 0)
    )
    duplicate_count = F.greatest(F.col("reported") - F.col("superseded") - 1, F.lit(0))

    def sum_revenue(row_count: Column) -> Column:
        return coalesce_zero(F.sum(F.col("amount") * row_count))

    category_totals = row_counts.groupBy("merch_cat").agg(
        sum_revenue(F.col("reported")).alias("reported_revenue"),
        sum_revenue(F.col("superseded")).alias("superseded"),
        sum_revenue(F.when(present(*TXN_KEY_COLUMNS), duplicate_count)).alias(
            "repeated"
        ),
    )
    overstatement = F.col("superseded") + F.col("repeated")
    reported_revenue = F.col("reported_revenue")
    return category_totals.withColumns(
        {
            "standing_revenue": (reported_revenue - overstatement).cast(TOTAL_TYPE),
            "overstated_share": ratio(overstatement, reported_revenue),
        }
    )
