"""Approximate metrics from fixed-size sketches, for when exact results are not worth the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.domain import APPROVED, DECLINED
from swipelake.functions.conditions import has_status, present
from swipelake.functions.periods import txn_month

# 2 ** 14 registers take 8 KiB and give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def card_sketches(txns: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of cards with approved transactions per card company and month."""
    approved_txns = txns.filter(
        has_status(APPROVED) & present("card_number", "txn_datetime")
    )
    return approved_txns.groupBy("card_company", txn_month()).agg(
        F.count("*").alias("txn_count"),
        F.hll_sketch_agg(F.xxhash64("card_number"), SKETCH_BITS).alias("cards"),
    )


def active_cards(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct cards per company, by month and overall ("all").

    A month may have any number of sketches, for example one per delivery.
    """
    periods = F.explode(F.array(F.date_format("txn_month", "yyyy-MM"), F.lit("all")))
    return (
        sketches.withColumn("period_name", periods)
        .groupBy("card_company", "period_name")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("active_cards"),
        )
    )


def estimate_amount_quantiles(txns: DataFrame) -> DataFrame:
    """Estimate quantiles of approved amounts per category and payment method.

    Each estimate is an observed amount in its group. The count, minimum and maximum are exact.
    """
    amount_paise = (F.col("txn_amount") * 100).cast("long")
    group_stats = (
        txns.filter(has_status(APPROVED))
        .groupBy("merch_cat", "pay_meth")
        .agg(
            F.count("txn_amount").alias("txn_count"),
            F.min("txn_amount").alias("min_amount"),
            F.max("txn_amount").alias("max_amount"),
            F.percentile_approx(
                amount_paise, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("paise"),
        )
        .filter(F.col("txn_count") > 0)
    )
    quantiles_rupees = {
        name: (F.col("paise")[index].cast("decimal(12,0)") / 100).cast("decimal(12,2)")
        for index, name in enumerate(QUANTILES)
    }
    return group_stats.withColumns(quantiles_rupees).drop("paise")


def find_high_decline_cards(
    txns: DataFrame, share_denominator: int = 1_000
) -> DataFrame:
    """Find cards that each account for at least ``1 / share_denominator`` of all declines.

    Partial aggregation shuffles only one count per card and task, so exact counts are cheap enough.
    """
    declines = txns.filter(has_status(DECLINED) & present("card_number"))
    decline_counts = declines.groupBy("card_number").agg(
        F.count("*").alias("estimated_declines")
    )
    with_total = decline_counts.withColumn(
        "all_declines", declines.agg(F.count("*")).scalar()
    )
    return with_total.filter(
        F.col("estimated_declines") * share_denominator >= F.col("all_declines")
    )
