"""Read delivered files as text lines, and list or stream the files in job directories."""

import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipelake.operators.joins import join_lookup
from swipelake.session import stage
from swipelake.sources import files
from swipelake.sources.dataset import UNLIMITED_FILE_AGE_OPTIONS
from swipelake.sources.literals import no_rows

# A line's position in its file. IDs are consecutive within a split, but not stable across scans.
SCAN_POSITION = ("split", "scan_id")

_WILDCARD = re.compile(r"[\\*?\[\]{}]")
_EMPTY_HOST = r"^(\w+):///"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_lines(
    spark: SparkSession, paths: Sequence[str], line_end: str | None = "\n"
) -> DataFrame:
    """Return ``file_path``, ``SCAN_POSITION`` and ``line_text`` for each line under ``paths``.

    Carriage returns are preserved by default because they may be inside quoted fields.
    """
    if not paths:
        return no_rows(
            spark, "file_path string, split bigint, scan_id bigint, line_text string"
        )
    return spark.read.text(list(map(_escape_glob, paths)), lineSep=line_end).select(
        _file_path(),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("scan_id"),
        F.col("value").alias("line_text"),
    )


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with any standard line ending and add a ``line_no`` column."""
    staged_df = stage(read_lines(spark, paths, line_end=None))
    return with_line_numbers(staged_df, staged_df)


def with_line_numbers(lines_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` to ``lines_df``, a subset of the staged scan ``staged_df``."""
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets_df = staged_df.groupBy("file_path", "split").agg(
        (cumulative_count - F.max("scan_id")).alias("shift")
    )
    joined_df = join_lookup(lines_df, offsets_df, ["file_path", "split"], "inner")
    return joined_df.withColumn("line_no", F.col("scan_id") + F.col("shift")).drop(
        "shift"
    )


def as_file_path(spark: SparkSession, path: str) -> str:
    """Normalize a path to the format of the ``file_path`` column."""
    return re.sub(_EMPTY_HOST, r"\1:/", unquote(files.full_uri(spark, path)))


def parent_folder() -> Column:
    """Return the parent directory of ``file_path`` as a ``folder`` column."""
    return F.regexp_replace("file_path", r"/[^/]*\z", "").alias("folder")


def list_job_files(spark: SparkSession, raw_root: str) -> DataFrame:
    """List the ``file_path`` of each CSV file in the job directories without opening it."""
    return _list_files(spark, [f"{raw_root}/job_id=*"])


def list_files_in(spark: SparkSession, folders: Collection[str]) -> DataFrame:
    """List the CSV files in the given directories, skipping directories that do not exist."""
    return _list_files(spark, list(map(_escape_glob, folders)))


def stream_job_files(
    spark: SparkSession, raw_root: str, files_per_batch: int
) -> DataFrame:
    """Stream the same paths as ``list_job_files``, emitting each new file once."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
    )
    reader = reader.options(pathGlobFilter="*.csv", maxFilesPerTrigger=files_per_batch)
    return reader.load(f"{raw_root}/job_id=*").select(_file_path())


def _list_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    if not (
        matched := [
            pattern for pattern in patterns if files.glob_exists(spark, pattern)
        ]
    ):
        return no_rows(spark, "file_path string")
    return spark.read.load(matched, "binaryFile", pathGlobFilter="*.csv").select(
        _file_path()
    )


def _escape_glob(path: str) -> str:
    return _WILDCARD.sub(r"\\\g<0>", path)


def _file_path() -> Column:
    """Return the decoded path of the input file, which Spark reports as a URL."""
    url = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))
    path = F.when(url.contains("%"), decoded).otherwise(url)
    return F.replace(path, F.lit(":///"), F.lit(":/")).alias("file_path")
