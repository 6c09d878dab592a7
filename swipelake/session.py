"""Spark session configuration, the shared working folder and reliable checkpoints."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from swipelake.sources import files

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Clean up this application's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 32

_stage_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)
_max_files: ContextVar[int | None] = ContextVar("most_files", default=None)


def build_session(
    app_name: str = "swipelake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_session(spark: SparkSession) -> None:
    """Set the session time zone to UTC, which all tables in this library use for times and dates.

    Also cap partition discovery parallelism, unless it is already configured, so that file
    listing does not launch a task for every job or date folder.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    parallelism = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    set_defaults(spark, {_LISTING_TASKS_SETTING: str(parallelism)})


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for name, value in settings.items():
        spark.conf.set(name, spark.conf.get(name, value))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the input split size so that tasks can sort or shuffle in memory.

    Rows are ten times larger in memory than in Parquet, so a default-sized split would spill.
    """
    return setting(spark, "spark.sql.files.maxPartitionBytes", "16m")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for compute-heavy work on small inputs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the working folder on storage shared by all cluster nodes.

    If none is configured, fall back to a temporary folder in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage."
            )
        folder = tempfile.mkdtemp(prefix="swipelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for a run under the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    shared_folder(rows.sparkSession)
    return _coalesce_to_file_limit(rows).checkpoint()


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to get column pruning and accurate size statistics.

    DataFrames carried across loop iterations must be staged. A checkpoint inherits its input's size
    estimate, which every join multiplies until computing it adds minutes to query planning.
    """
    spark = rows.sparkSession
    folder = _stage_folder.get() or files.create_app_temp_folder(
        spark, f"{shared_folder(spark)}/stages"
    )
    path = f"{folder}/{uuid.uuid4().hex}"
    _coalesce_to_file_limit(rows).write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within this context on exit instead of at application shutdown."""
    with files.temporary_folder(spark, f"{shared_folder(spark)}/stages") as folder:
        token = _stage_folder.set(folder)
        try:
            yield
        finally:
            _stage_folder.reset(token)


@contextmanager
def in_few_files(count: int) -> Iterator[None]:
    """Coalesce checkpoints and staged data to at most ``count`` partitions within this context.

    Use for steps known to be small, which would otherwise write a file per shuffle partition.
    """
    token = _max_files.set(count)
    try:
        yield
    finally:
        _max_files.reset(token)


def _coalesce_to_file_limit(rows: DataFrame) -> DataFrame:
    return rows.coalesce(max_files) if (max_files := _max_files.get()) else rows


def checkpoint_and_measure(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Wait for all actions to finish, then return their results or raise the first error.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in actions]
    return [future.result() for future in futures]
