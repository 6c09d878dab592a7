"""Retry and recovery analysis for declined transactions."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from swipelake.domain import APPROVED, DECLINED
from swipelake.functions.conditions import has_status, present
from swipelake.functions.money import coalesce_zero, ratio, total
from swipelake.functions.periods import MINUTE
from swipelake.operators.sequences import add_lookback_columns

_CHARGE_KEY = ("card_number", "merch_name", "txn_amount")


def compute_decline_recovery(
    txns: DataFrame, max_gap_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Count each merchant's declined sales that were recovered by a retry or lost.

    An attempt is a distinct (card, merchant, amount, time) and is approved if any of its rows is.
    Consecutive declines at most ``max_gap_seconds`` apart belong to the same sale. The sale is
    recovered if an approval follows its last decline within that interval, and lost otherwise.
    """
    attempts = (
        txns.filter(
            has_status(APPROVED, DECLINED) & present(*_CHARGE_KEY, "txn_datetime")
        )
        .groupBy(*_CHARGE_KEY, F.unix_seconds("txn_datetime").alias("second"))
        .agg(F.bool_or(has_status(APPROVED)).alias("is_approved"))
    )

    def build_retry_columns(window: WindowSpec) -> dict[str, Column]:
        has_retry = F.lag("second").over(window) - F.col("second") <= max_gap_seconds
        return {"retry_approved": F.when(has_retry, F.lag("is_approved").over(window))}

    is_recovered = F.col("retry_approved")
    is_lost = F.isnull("retry_approved")
    return (
        add_lookback_columns(
            attempts,
            _CHARGE_KEY,
            -F.col("second"),
            max_gap_seconds,
            build_retry_columns,
        )
        .filter(~F.col("is_approved"))
        .groupBy("merch_name")
        .agg(
            F.count("*").alias("declined_attempts"),
            F.count_if(is_recovered).alias("recovered_sales"),
            F.count_if(is_lost).alias("lost_sales"),
            coalesce_zero(total(where=is_recovered)).alias("recovered_amount"),
            coalesce_zero(total(where=is_lost)).alias("lost_amount"),
            ratio(F.count_if(is_recovered), F.count_if(is_recovered | is_lost)).alias(
                "recovery_share"
            ),
        )
    )
