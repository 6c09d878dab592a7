"""Fraud labels, alert metrics and merchant exposure derived from analyst verdicts on card-days."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.domain import APPROVED
from swipelake.functions.conditions import has_status, present
from swipelake.functions.money import ratio
from swipelake.operators.joins import join_lookup
from swipelake.reports.standard import daily_declines

CARD_DAY_KEY = ["card_number", "txn_date"]


def get_reviewed_card_days(reviews: DataFrame) -> DataFrame:
    """Return one row per card-day with a verdict, labeled as fraud if any verdict is fraud."""
    labeled_reviews = reviews.filter(present(*CARD_DAY_KEY, "is_fraud"))
    return labeled_reviews.groupBy(*CARD_DAY_KEY).agg(
        F.bool_or("is_fraud").alias("is_fraud")
    )


def get_defrauded_cards(reviews: DataFrame) -> DataFrame:
    """Return the earliest fraud date and confirmation time for each card with confirmed fraud."""
    fraud_reviews = reviews.filter(F.col("is_fraud") & present("card_number"))
    return fraud_reviews.groupBy("card_number").agg(
        F.min("txn_date").alias("fraud_date"),
        F.min("reviewed_at").alias("confirmed_at"),
    )


def backtest_thresholds(
    txns: DataFrame, reviews: DataFrame, max_threshold: int = 10
) -> DataFrame:
    """Compute daily decline alert volume, precision and recall from 0 to ``max_threshold``.

    Card-days are aggregated once by decline count and verdict; every threshold reuses those counts.
    """
    declines = daily_declines(txns).filter(present(*CARD_DAY_KEY))
    capped_declines = F.least(
        F.zeroifnull("decline_count"), F.lit(max_threshold + 1)
    ).alias("level")
    card_days = declines.join(get_reviewed_card_days(reviews), CARD_DAY_KEY, "full")
    alert_conditions = {
        threshold: F.col("level") > threshold for threshold in range(max_threshold + 1)
    }
    return compute_alert_metrics(
        card_days.groupBy(capped_declines, "is_fraud").count(),
        "threshold",
        alert_conditions,
    )


def compute_alert_metrics(
    histogram: DataFrame, key_column: str, alert_conditions: Mapping[int | str, Column]
) -> DataFrame:
    """Compute one row of metrics per alert condition from a ``count`` of card-days by verdict."""

    def count_card_days(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    is_fraud = F.col("is_fraud")
    counts = (
        F.struct(
            F.lit(name).alias(key_column),
            count_card_days(is_alerted).alias("alerts"),
            count_card_days(is_alerted & is_fraud).alias("true_alerts"),
            count_card_days(is_alerted & ~is_fraud).alias("false_alerts"),
            count_card_days(~is_alerted & is_fraud).alias("missed"),
        )
        for name, is_alerted in alert_conditions.items()
    )
    outcomes = histogram.agg(F.array(*counts).alias("outcomes"))
    true_positives = F.col("true_alerts")
    return outcomes.select(F.inline("outcomes")).withColumns(
        {
            "alert_precision": ratio(
                true_positives, true_positives + F.col("false_alerts")
            ),
            "alert_recall": ratio(true_positives, true_positives + F.col("missed")),
        }
    )


def find_common_points_of_purchase(
    txns: DataFrame, reviews: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Find merchants with exposed cards, and the share of each merchant's cards that were exposed.

    A card is exposed if it paid the merchant in the ``lookback_days`` before its first fraud.
    """
    has_required_fields = present("card_number", "merch_name", "txn_datetime")
    payments = txns.filter(has_status(APPROVED) & has_required_fields)
    defrauded_cards = get_defrauded_cards(reviews).select("card_number", "fraud_date")
    is_exposed = F.datediff("fraud_date", F.to_date("txn_datetime")).between(
        1, lookback_days
    )
    return (
        join_lookup(payments, defrauded_cards, ["card_number"])
        .groupBy("merch_name", "card_number")
        .agg(F.bool_or(is_exposed).alias("is_exposed"))
        .groupBy("merch_name")
        .agg(
            F.count("*").alias("all_cards"),
            F.count_if("is_exposed").alias("exposed_cards"),
        )
        .filter(F.col("exposed_cards") > 0)
        .withColumn("exposed_share", ratio(F.col("exposed_cards"), F.col("all_cards")))
    )
