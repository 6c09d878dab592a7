"""Read and write raw deliveries as CSV with a header, partitioned into ``job_id=<id>`` folders.

These readers are for verifying the output of this module's writers. External deliveries, which may
be very large or malformed, are read by ``swipelake.sources.landing``.
"""

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from swipelake.domain import TIME_FORMAT, TRANSACTION_COLUMNS
from swipelake.session import use_small_splits
from swipelake.sources import files
from swipelake.sources.literals import no_rows

ROWS_PER_FILE = 200_000

_WRITE_OPTIONS = {
    "header": True,
    "timestampFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fail on a header that does not match the schema instead of misaligning values.
# multiLine makes files unsplittable, which is fine because the rows per file are capped.
_READ_OPTIONS = {"header": True, "enforceSchema": False, "multiLine": True}

# Characters that Spark escapes in partition folder names.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_CONCURRENT_MOVES = 32
# Shuffle cost is negligible up to this row count.
_SMALL_INPUT_ROWS = 1_000_000
# Number of rows that justifies one additional output file.
_ROWS_PER_CHUNK = 10_000


def job_folder(root: str, job_id: str) -> str:
    """Return a job's folder path, following Spark's partition naming."""
    name = _ESCAPED_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", job_id)
    return f"{root.rstrip('/')}/job_id={name or _HIVE_DEFAULT_PARTITION}"


def folder_job_id() -> Column:
    """Return the ``job_id`` partition column, restoring empty IDs that Spark reads back as null."""
    return F.coalesce("job_id", F.lit("")).alias("job_id")


def decode_job_id(name: Column) -> Column:
    """Decode a partition value escaped by ``job_folder`` back into a job ID."""
    decoded = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name == _HIVE_DEFAULT_PARTITION, "").otherwise(
        F.coalesce(decoded, name)
    )


def csv_writer(rows: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrameWriter:
    """Return a CSV writer that includes a header and round-trips strings unchanged."""
    return rows.write.format("csv").options(
        **_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file
    )


@contextmanager
def replacing_job_folders(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a staging root for job folders, and move them into ``root`` on success.

    Batch and streaming readers never see a partially written job. Replaced folders are archived
    under ``<root>/_superseded``, which Spark ignores. Other jobs are unaffected.
    """
    root = root.rstrip("/")
    archive_root = f"{root}/_superseded/{files.new_run_id()}"

    def commit_partition(name: str) -> None:
        if files.exists(spark, f"{root}/{name}"):
            files.move(spark, f"{root}/{name}", f"{archive_root}/{name}")
        files.move(spark, f"{staging_root}/{name}", f"{root}/{name}")

    with files.temporary_folder(spark, f"{root}/_drafts") as staging_root:
        yield staging_root
        partitions = [
            name
            for name in files.list_names(spark, staging_root)
            if name.startswith("job_id=")
        ]
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(commit_partition, partitions))


def write_job(
    rows: DataFrame, root: str, job_id: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite a single job's partition. Unlike ``write_jobs``, this never shuffles."""
    with replacing_job_folders(rows.sparkSession, root) as staging_root:
        csv_writer(rows, rows_per_file).save(job_folder(staging_root, job_id))


def is_clustered_by_job(rows: DataFrame) -> bool:
    """Return whether the input is large and clustered enough by job to write without a shuffle.

    Each task would write one file per job it holds. Estimating that count reads only ``job_id``.
    """
    file_row_counts = (
        rows.select("job_id").groupBy("job_id", F.spark_partition_id()).count()
    )
    totals = file_row_counts.agg(
        F.count("*"), F.count_distinct("job_id"), F.zeroifnull(F.sum("count"))
    )
    file_count, job_count, row_count = totals.first()
    return (
        row_count > _SMALL_INPUT_ROWS
        and file_count <= 2 * job_count + row_count / _ROWS_PER_CHUNK
    )


def write_jobs(rows: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Overwrite the partition of every job in ``rows``, leaving other partitions unchanged."""
    spark = rows.sparkSession
    with use_small_splits(spark), replacing_job_folders(spark, root) as staging_root:
        clustered = (
            rows if is_clustered_by_job(rows) else rows.hint("rebalance", "job_id")
        )
        csv_writer(clustered, rows_per_file).partitionBy("job_id").save(
            staging_root, mode="append"
        )


def read_job(
    spark: SparkSession, folder: str, columns: Sequence[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Read a single job folder with all columns as strings."""
    return spark.read.schema(_text_schema(columns)).options(**_READ_OPTIONS).csv(folder)


def read_jobs(
    spark: SparkSession, root: str, columns: Sequence[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Read all job folders as string columns plus ``job_id``, ignoring other files in ``root``."""
    if not files.glob_exists(spark, f"{root}/job_id=*"):
        return no_rows(spark, _text_schema(["job_id", *columns]))
    # Declaring job_id prevents IDs such as 007260 and 412e07 from being inferred as numbers.
    reader = spark.read.schema(_text_schema([*columns, "job_id"]))
    reader = reader.options(**_READ_OPTIONS, basePath=root, pathGlobFilter="*.csv")
    return reader.csv(f"{root}/job_id=*").select(folder_job_id(), *columns)


def _text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])
