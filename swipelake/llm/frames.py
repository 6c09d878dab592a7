"""Shared Spark helpers for the corpus operators: row keys, checkpointing and sharding."""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from swipelake.operators.joins import Lookup
from swipelake.session import (
    checkpoint,
    checkpoint_and_measure,
    in_few_files,
    set_defaults,
    setting,
)

MAX_ID = 2**63 - 1
# Training samples are bounded in size, so a fixed number of files is enough.
SAMPLE_FILES = 8

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COPIES_PER_TASK = 50_000
_ROWS_PER_FILE = 50_000
_SHARDS_PER_TASK = 8


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to a string aliased as ``text``, replacing nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("text")


def id_sort_key(column: str = "doc_id") -> Column:
    """Cast an id column to a numeric sort key that orders nulls last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(MAX_ID))


class KeyedRows:
    """Wraps each row in a ``row`` struct and assigns it a unique, deterministic ``row_key``.

    The key is the id, unless that id is duplicated. Such rows are keyed by a hash of their content
    and their index among identical rows, which are counted before the shuffle and exploded after
    it. The struct prevents name collisions between the caller's columns and an operator's.
    """

    def __init__(self, rows: DataFrame, id_column: str = "doc_id"):
        self.spark = use_small_batches(rows.sparkSession)
        self.rows = rows.select(
            id_sort_key(id_column).alias("row_key"), F.struct("*").alias("row")
        )
        id_counts = self.rows.groupBy("row_key").count()
        self.count, distinct_count = id_counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        if distinct_count < self.count:
            with self.slim_steps():
                duplicate_ids = Lookup(
                    id_counts.filter(F.col("count") > 1), ["row_key"], load="count"
                )
            copies = _explode_copies(
                duplicate_ids.join(self.rows, "left_semi").groupBy("row").count()
            )
            rekeyed = copies.select(F.xxhash64(F.to_json("row"), "copy"), "row")
            self.rows = duplicate_ids.join(self.rows, "left_anti").union(rekeyed)

    @contextmanager
    def slim_steps(self) -> Iterator[None]:
        """Limit file count and clean up shuffles for steps that write only a few numbers per row."""
        with shuffle_cleanup(self.spark), in_few_files(
            get_shard_count(self.count, _ROWS_PER_FILE)
        ):
            yield

    def without(self, dropped: DataFrame) -> DataFrame:
        """Return the original rows whose ``row_key`` is not in ``dropped``."""
        with self.slim_steps():
            dropped_keys = Lookup(dropped.select("row_key"), ["row_key"])
        return dropped_keys.join_unique(self.rows, "left_anti").select("row.*")


def _explode_copies(row_counts: DataFrame) -> DataFrame:
    """Repeat each ``row`` ``count`` times with a 0-based ``copy``; large counts span many tasks."""
    starts = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(_COPIES_PER_TASK))
    )
    chunks = row_counts.withColumn("start", starts).hint("rebalance")
    last_index = F.least("count", F.col("start") + _COPIES_PER_TASK) - 1
    return chunks.select(
        "row", F.explode(F.sequence("start", last_index)).alias("copy")
    )


def use_small_batches(spark: SparkSession) -> SparkSession:
    """Lower the Arrow batch size from 64 MB to 8 MB, unless the session already sets it.

    The JVM and the Python worker each hold several off-heap copies of a batch.
    """
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})
    return spark


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it ends."""
    return setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def store(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and delete the upstream shuffle files."""
    with shuffle_cleanup(rows.sparkSession):
        # A DataFrame reads the setting at creation, so create a new one with select("*").
        return checkpoint(rows.select("*"))


def checkpoint_with_metrics(
    rows: DataFrame,
    checkpoint_fn: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``store``, but also compute numeric metrics in the same pass (zero for empty input)."""
    with shuffle_cleanup(rows.sparkSession):
        checkpointed, metric_values = checkpoint_and_measure(
            rows, checkpoint_fn, **metrics
        )
    return checkpointed, {name: metric_values.get(name) or 0 for name in metrics}


def get_shard_count(total: float, per_shard: float) -> int:
    """Return the number of shards needed to hold ``total``, with a minimum of one."""
    return max(1, math.ceil(total / per_shard))


def hash_shard(num_shards: int | Column, *columns: str | Column) -> Column:
    """Return a ``shard`` column that distributes the values of ``columns`` evenly by hash."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_shards)).cast("int").alias("shard")


def get_task_count(spark: SparkSession, num_shards: int) -> int:
    """Return a task count giving full waves, with several shards per task to avoid small files."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        num_shards, cores * get_shard_count(num_shards, cores * _SHARDS_PER_TASK)
    )


def group_by_shard(rows: DataFrame, num_shards: int) -> GroupedData:
    """Group rows by ``shard``, an id below ``num_shards``, spreading shards evenly across tasks."""
    return rows.repartitionById(
        get_task_count(rows.sparkSession, num_shards), "shard"
    ).groupBy("shard")
