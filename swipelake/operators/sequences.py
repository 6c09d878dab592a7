"""Ordered window computations for groups that may be too large for a single task.

A standard window sorts an entire group in one task. These operators split each group into
contiguous ranges of its sort order and pass each range only the state it needs from earlier ones.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swipelake.functions.periods import DAY


def add_sequence_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    carry: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Number the rows of each group by ascending ``order_by``, including groups with null keys.

    ``block`` is a row's block ID and must be non-decreasing in ``order_by``. Blocks are sorted
    independently, and only one summary row per block goes through a per-group window. Adds:

    - ``position``: the running row count, or running sum of ``weight``, including the current row;
    - ``group_size``: the same count or sum over the whole group;
    - ``previous``: the previous row's ``carry`` columns, if any are given; null for the first row.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    carry_struct = F.struct(*carry)
    blocked_df = df.withColumn("_stretch", F.struct(*keys, block.alias("_block")))

    group_window = Window.partitionBy(*(F.col("_stretch")[key] for key in keys))
    summary_window = group_window.orderBy("_stretch._block")
    summary_df = (
        blocked_df.groupBy("_stretch")
        .agg(
            F.sum(row_weight).alias("_size"),
            F.max_by(carry_struct, F.struct(*order_by)).alias("_last"),
        )
        .select(
            "_stretch",
            (F.sum("_size").over(summary_window) - F.col("_size")).alias("_before"),
            F.sum("_size").over(group_window).alias("group_size"),
            F.lag("_last").over(summary_window).alias("_handover"),
        )
    )

    block_window = Window.partitionBy("_stretch").orderBy(*order_by)
    running_sum = F.sum(row_weight).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_df = blocked_df.join(summary_df, "_stretch").withColumn(
        "position", F.col("_before") + running_sum
    )
    if carry:
        previous = F.coalesce(F.lag(carry_struct).over(block_window), "_handover")
        numbered_df = numbered_df.withColumn("previous", previous)
    return numbered_df.drop("_stretch", "_before", "_handover")


def block_of(number: Column | str) -> Column:
    """Return the ``block`` ID for an integer, with at most 65,536 distinct values per block."""
    return F.shiftright(number, 16)


def add_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    lookback_seconds: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add window columns that depend on at most the last ``lookback_seconds`` for each key.

    Rows are bucketed by ``event_time`` (in seconds), and rows near the end of a bucket are
    replicated into the next one. The window passed to ``build_columns``, ordered by event time and
    ``ties``, therefore covers at least ``lookback_seconds`` before each row, and may cover more.
    With one row per key per second, partition size is bounded by the bucket width. Negate
    ``event_time`` to look ahead.
    """
    bucket_width = max(min(DAY, 8 * lookback_seconds), 2 * lookback_seconds, 1)
    seconds = F.col("_second")
    own_bucket = F.floor(seconds / bucket_width)
    last_bucket = F.floor((seconds + lookback_seconds) / bucket_width)
    bucketed_df = df.withColumn("_second", event_time).withColumn(
        "_slice", F.explode(F.sequence(own_bucket, last_bucket))
    )
    window = Window.partitionBy(*keys, "_slice").orderBy("_second", *ties)
    windowed_df = bucketed_df.withColumns(dict(build_columns(window)))
    return windowed_df.filter(F.col("_slice") == own_bucket).drop("_second", "_slice")


def trailing_sum(value: Column | str, window: WindowSpec, length: int) -> Column:
    """Return the rolling sum over the last ``length`` ordering units, including the current one.

    Uses the difference of two cumulative sums, because a sliding frame is recomputed for each row.
    """

    def cumulative_sum(end: int) -> Column:
        running_sum = F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, end)
        )
        return F.coalesce(running_sum, F.lit(0))

    return cumulative_sum(0) - cumulative_sum(-length)
