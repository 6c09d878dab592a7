"""Detect decline bursts: sessions of closely spaced declines per card, across day boundaries.

Spark's session windows emit a session only after it closes, and sort all rows of a card in one
task. Instead, each batch is pre-aggregated into intervals, at most one per card and half hour,
which are merged with nearby stored sessions. Open bursts are visible immediately, and a late row
can extend a burst or merge two.

The table is an append-only changelog: new sessions have ``sign`` 1, and superseded ones have -1.
Sessions are partitioned by month; the few that cross a month boundary go in the null partition.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from swipelake.domain import DECLINED
from swipelake.functions.conditions import has_status, present
from swipelake.functions.money import TOTAL_TYPE, total
from swipelake.functions.periods import MINUTE, txn_month
from swipelake.reports.standard import DECLINE_COUNT_THRESHOLD
from swipelake.session import checkpoint_and_measure
from swipelake.sources.versioned import VersionedTable
from swipelake.streaming.sinks import StreamJob, apply_to_table


def decline_bursts(
    txns: DataFrame,
    root: str,
    gap: int = 30 * MINUTE,
    above: int = DECLINE_COUNT_THRESHOLD,
) -> StreamJob:
    """Sessionize each card's declines, allowing at most ``gap`` seconds between them.

    Short sessions are stored as they may grow; only those over ``above`` declines are returned.
    """
    declines = txns.filter(
        has_status(DECLINED) & present("card_number", "txn_datetime")
    ).select(
        "card_number",
        F.col("txn_datetime").alias("first_time"),
        F.col("txn_datetime").alias("last_time"),
        F.lit(1).cast("long").alias("decline_count"),
        F.col("txn_amount").cast(TOTAL_TYPE).alias("declined_amount"),
        txn_month(),
        F.lit(1).cast("long").alias("sign"),
    )
    job = apply_to_table(
        declines, root, "append", partial(_merge_decline_batch, gap=gap), "txn_month"
    )
    is_burst = F.col("decline_count") > above
    return replace(
        job,
        read=lambda: _compute_net_changes(job.read().filter(is_burst)).drop(
            "txn_month", "sign"
        ),
    )


def _merge_decline_batch(
    table: VersionedTable, declines: DataFrame, gap: int
) -> VersionedTable:
    """Merge a batch into the stored sessions of its cards, in the months within ``gap`` of it."""
    time_bucket = F.floor(F.unix_seconds("first_time") / gap).alias("part")
    intervals_df = _spans(declines.groupBy("card_number", time_bucket))

    def collect_months(time_col: str, offset_seconds: int) -> Column:
        return F.collect_set(
            F.trunc(
                F.timestamp_seconds(F.unix_seconds(time_col) + offset_seconds), "month"
            )
        )

    month_sets = (
        collect_months("first_time", -gap),
        collect_months("first_time", 0),
        collect_months("last_time", gap),
    )
    intervals_df, stats = checkpoint_and_measure(
        intervals_df, months=F.concat(*month_sets).cast("array<string>")
    )
    if not stats["months"]:
        return table
    candidates_df = table.read([None, *stats["months"]])
    cards_df = intervals_df.select("card_number").distinct()
    existing_df = _compute_net_changes(
        candidates_df.join(cards_df, "card_number", "left_semi")
    )
    merged_df = _merge_intervals(
        existing_df.drop("sign").unionByName(intervals_df), gap
    ).withColumn("sign", F.lit(1))
    changes = _compute_net_changes(
        merged_df.unionByName(existing_df.withColumn("sign", -F.col("sign")))
    )
    return table.append(changes).compacted(combine=_compute_net_changes)


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum ``sign`` per session and drop sessions whose inserts and retractions cancel out."""
    net_df = changes.groupBy(*changes.drop("sign").columns).agg(
        F.sum("sign").alias("sign")
    )
    return net_df.filter(F.col("sign") != 0)


def _merge_intervals(intervals_df: DataFrame, gap: int) -> DataFrame:
    """Merge each card's intervals that overlap or are within ``gap`` seconds of each other."""
    card_window = Window.partitionBy("card_number").orderBy("first_time", "last_time")
    prev_max_end = F.max("last_time").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = F.unix_seconds("first_time") - F.unix_seconds(prev_max_end)
    flagged_df = intervals_df.withColumn(
        "starts", F.when(idle_seconds <= gap, 0).otherwise(1)
    )
    sessions_df = flagged_df.withColumn("part", F.sum("starts").over(card_window))
    return _spans(sessions_df.groupBy("card_number", "part"))


def _spans(grouped: GroupedData) -> DataFrame:
    merged_df = grouped.agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("decline_count").alias("decline_count"),
        total("declined_amount").alias("declined_amount"),
    )
    start_month = txn_month("first_time")
    end_month = txn_month("last_time")
    return merged_df.drop("part").withColumn(
        "txn_month", F.when(start_month == end_month, end_month)
    )
