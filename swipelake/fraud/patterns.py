"""Detect suspicious sequences of transactions on a card.

A card's full history is never sorted as a single window partition. Rows are first aggregated per
second, the timestamp resolution, and then windowed by time bucket (see ``add_lookback_columns``).
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swipelake.domain import APPROVED, DECLINED, PURCHASE, REVERSED
from swipelake.functions.conditions import has_status, has_type, present
from swipelake.functions.money import TOTAL_TYPE, total
from swipelake.functions.periods import DAY, HOUR, MINUTE, txn_date
from swipelake.operators.joins import join_lookup
from swipelake.operators.sequences import add_lookback_columns, trailing_sum
from swipelake.reports.standard import (
    DECLINE_COUNT_THRESHOLD,
    HIGH_RISK_THRESHOLD,
    fraud_alerts,
)
from swipelake.session import checkpoint

CHARGE_KEY = ("card_number", "merch_name", "amount")


def get_alerted_transactions(
    txns: DataFrame, above: int = DECLINE_COUNT_THRESHOLD
) -> DataFrame:
    """Return all transactions for card-days with a fraud alert, with a running decline count."""
    card_day_key = ["card_number", "txn_date"]
    card_time_key = ["card_number", "txn_time"]
    output_columns = [
        *card_day_key,
        "txn_time",
        "merch_name",
        "city",
        "txn_status",
        "amount",
    ]
    events = (
        _get_card_events(txns)
        .withColumn("txn_date", txn_date("txn_time"))
        .select(*output_columns)
    )
    alerts = fraud_alerts(txns, above=above)
    alerted_txns = checkpoint(join_lookup(events, alerts, card_day_key, "inner"))

    card_day_window = Window.partitionBy(*card_day_key).orderBy("txn_time")
    running_declines = alerted_txns.groupBy(*card_day_key, "txn_time").agg(
        F.sum(F.count_if(has_status(DECLINED)))
        .over(card_day_window)
        .alias("declines_so_far")
    )
    return join_lookup(
        alerted_txns, running_declines.drop("txn_date"), card_time_key
    ).select(*output_columns, "decline_count", "declines_so_far")


def decline_velocity(
    txns: DataFrame, above: int = DECLINE_COUNT_THRESHOLD
) -> DataFrame:
    """Find timestamps at which a card's rolling 24-hour decline count exceeds ``above``."""
    per_second_stats = (
        _get_card_events(txns)
        .filter(has_status(DECLINED))
        .groupBy("card_number", "txn_time")
        .agg(
            F.count("*").alias("declines"),
            F.count("amount").alias("amounts"),
            total("amount").alias("amount"),
        )
    )

    def compute_24h_totals(window: WindowSpec) -> dict[str, Column]:
        decline_count, amount_count, amount_sum = (
            trailing_sum(name, window, DAY)
            for name in ("declines", "amounts", "amount")
        )
        return {
            "declines_24h": decline_count,
            "amount_24h": F.when(amount_count > 0, amount_sum.cast(TOTAL_TYPE)),
        }

    return (
        add_lookback_columns(
            per_second_stats,
            ["card_number"],
            _to_epoch_seconds(),
            DAY,
            compute_24h_totals,
        )
        .filter(F.col("declines_24h") > above)
        .select("card_number", "txn_time", "declines_24h", "amount_24h")
    )


def approvals_after_declines(
    txns: DataFrame, within: int = HOUR, above: int = DECLINE_COUNT_THRESHOLD
) -> DataFrame:
    """Detect card testing: approvals after more than ``above`` declines in ``within`` seconds.

    Each decline is attributed to the next approval. A decline with the same timestamp as an
    approval cannot be ordered relative to it and is not counted.
    """
    is_approved = has_status(APPROVED)
    per_second_stats = (
        _get_card_events(txns)
        .filter(has_status(APPROVED, DECLINED))
        .groupBy("card_number", "txn_time")
        .agg(
            F.count("*").alias("rows"),
            F.bool_or(is_approved).alias("is_approval"),
            total("amount", where=is_approved).alias("approved_amount"),
        )
    )

    def get_next_approval(window: WindowSpec) -> dict[str, Column]:
        approval = F.when(F.col("is_approval"), F.struct("txn_time", "approved_amount"))
        return {"approval": F.last(approval, ignorenulls=True).over(window)}

    declines = add_lookback_columns(
        per_second_stats,
        ["card_number"],
        -_to_epoch_seconds(),
        within,
        get_next_approval,
    ).filter(
        ~F.col("is_approval")
        & (_to_epoch_seconds("approval.txn_time") - _to_epoch_seconds() <= within)
    )
    return (
        declines.groupBy("card_number", "approval")
        .agg(
            F.sum("rows").alias("prior_declines"),
            F.min("txn_time").alias("first_decline_time"),
        )
        .filter(F.col("prior_declines") > above)
        .select(
            "card_number",
            "approval.txn_time",
            "prior_declines",
            "first_decline_time",
            "approval.approved_amount",
        )
    )


def city_hops(txns: DataFrame, within: int = 30 * MINUTE) -> DataFrame:
    """Find consecutive uses of a card in different cities, at most ``within`` seconds apart."""
    card_key = ["card_number"]
    visits = (
        _get_card_events(txns)
        .filter(present("city"))
        .select(*card_key, "txn_time", "city")
        .distinct()
    )

    def get_previous_visit(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_city": F.lag("city").over(window),
            "gap_seconds": _to_epoch_seconds()
            - F.lag(_to_epoch_seconds()).over(window),
        }

    is_hop = (F.col("city") != F.col("previous_city")) & (
        F.col("gap_seconds") <= within
    )
    return add_lookback_columns(
        visits, card_key, _to_epoch_seconds(), within, get_previous_visit, ties=["city"]
    ).filter(is_hop)


def find_double_charges(txns: DataFrame, within: int = 5 * MINUTE) -> DataFrame:
    """Find approved purchases that repeat a card, merchant and amount in ``within`` seconds."""

    def get_previous_charge(window: WindowSpec) -> dict[str, Column]:
        return {"previous_time": F.lag("txn_time").over(window)}

    return (
        add_lookback_columns(
            _get_distinct_charges(txns),
            CHARGE_KEY,
            _to_epoch_seconds(),
            within,
            get_previous_charge,
        )
        .withColumn(
            "gap_seconds", _to_epoch_seconds() - _to_epoch_seconds("previous_time")
        )
        .filter(F.col("gap_seconds") <= within)
    )


def split_payments(txns: DataFrame, limit: int = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Find payments of at most ``limit`` rupees whose total per card, merchant and day exceeds it.

    Splitting a payment is a common way to evade per-transaction amount checks.
    """
    return (
        _get_distinct_charges(txns)
        .filter((F.col("amount") > 0) & (F.round("amount") <= limit))
        .groupBy("card_number", "merch_name", txn_date("txn_time"))
        .agg(
            F.count("*").alias("payments"),
            total("amount").alias("total_amount"),
            F.max("amount").alias("largest_amount"),
            F.min("txn_time").alias("first_time"),
            F.max("txn_time").alias("last_time"),
        )
        .filter(F.round("total_amount") > limit)
    )


def match_reversals(txns: DataFrame, within: int = 30 * DAY) -> DataFrame:
    """Match each reversal to the same charge's latest approval in the lookback window, if any.

    This is an as-of join using one window over both statuses, so no candidate pairs are generated.
    """
    per_second_stats = (
        _get_card_events(txns)
        .filter(has_status(APPROVED, REVERSED) & present(*CHARGE_KEY))
        .groupBy(*CHARGE_KEY, "txn_time")
        .agg(
            F.count_if(has_status(REVERSED)).alias("copies"),
            F.bool_or(has_status(APPROVED)).alias("is_approval"),
        )
    )

    def get_latest_approval(window: WindowSpec) -> dict[str, Column]:
        approved_at = F.when(F.col("is_approval"), F.col("txn_time"))
        return {"approved_at": F.max(approved_at).over(window)}

    lag_seconds = _to_epoch_seconds() - _to_epoch_seconds("approved_at")
    return (
        add_lookback_columns(
            per_second_stats,
            CHARGE_KEY,
            _to_epoch_seconds(),
            within,
            get_latest_approval,
        )
        .filter(F.col("copies") > 0)
        .select(
            *CHARGE_KEY,
            F.col("txn_time").alias("reversal_time"),
            "copies",
            F.when(lag_seconds <= within, F.col("approved_at")).alias("original_time"),
            F.when(lag_seconds <= within, lag_seconds).alias("lag_seconds"),
        )
    )


def _get_card_events(txns: DataFrame) -> DataFrame:
    """Rename the time and amount columns and drop rows with a null card number or timestamp."""
    renamed = txns.withColumnsRenamed(
        {"txn_datetime": "txn_time", "txn_amount": "amount"}
    )
    return renamed.filter(present("card_number", "txn_time"))


def _get_distinct_charges(txns: DataFrame) -> DataFrame:
    """Return approved purchases, deduplicating redelivered rows by charge key and timestamp."""
    purchases = _get_card_events(txns).filter(
        has_status(APPROVED) & has_type(PURCHASE) & present(*CHARGE_KEY)
    )
    return purchases.select(*CHARGE_KEY, "txn_time").distinct()


def _to_epoch_seconds(time_column: str = "txn_time") -> Column:
    return F.unix_seconds(time_column)
