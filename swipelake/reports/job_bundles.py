"""Per-job report bundles, computed and written for many jobs in one batch.

::

    <root>/job_id=<id>/sheet=Workbook/part-*
    <root>/job_id=<id>/sheet=Manifest/part-*

Most per-job reports have only a few rows, so writing them separately would create too many small
files. Instead, all ten share one Parquet dataset, the workbook. Each row has a ``sheet_no`` and
populates the struct column named after its sheet, so reading one report prunes the others' columns.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.conditions import is_in_values
from swipelake.reports.bundle import (
    MANIFEST,
    MANIFEST_SCHEMA,
    SHEET_NUMBERS,
    SHEETS,
    WORKBOOK,
)
from swipelake.session import get_shuffle_partitions
from swipelake.sources import files
from swipelake.sources.job_folders import (
    folder_job_id,
    job_folder,
    replacing_job_folders,
)
from swipelake.sources.literals import no_rows


def publish_job_bundles(
    txns: DataFrame, job_ids: Collection[str], root: str
) -> dict[str, str]:
    """Write a bundle for each given job that has rows in ``txns`` and return the paths by job ID.

    Each bundle is published atomically, replacing any output from an earlier attempt.
    """
    spark = txns.sparkSession
    tiebreak_cols = [name for name, sheet in SHEETS.items() if sheet.ranked_by]
    workbooks_df = (
        union_reports(txns.filter(is_in_values("job_id", job_ids)))
        .withColumn("sheet", F.lit(WORKBOOK))
        .orderBy(
            "job_id", "sheet", "sheet_no", F.asc_nulls_last("place"), *tiebreak_cols
        )
        .drop("place")
    )
    with replacing_job_folders(spark, root) as staging_dir:
        _write(workbooks_df, staging_dir)
        _write(
            count_sheets(spark.read.schema(workbooks_df.schema).parquet(staging_dir)),
            staging_dir,
        )
        written_paths = {
            f"{staging_dir}/{name}" for name in files.list_names(spark, staging_dir)
        }
    return {
        job_id: job_folder(root, job_id)
        for job_id in job_ids
        if job_folder(staging_dir, job_id) in written_paths
    }


def read_job_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Read the manifests of all job bundles under ``root``, with a ``job_id`` column."""
    schema = f"job_id string, {MANIFEST_SCHEMA}"
    if not files.glob_exists(spark, f"{root}/job_id=*"):
        return no_rows(spark, schema)
    sheets_df = spark.read.schema(f"{schema}, sheet string").parquet(root)
    return sheets_df.filter(F.col("sheet") == MANIFEST).select(
        folder_job_id(), "sheet_no", "sheet_name", "sheet_rows", "total_rows"
    )


def union_reports(txns: DataFrame) -> DataFrame:
    """Union all reports for all jobs, with ``place`` as the sort key within each sheet."""

    def build_sheet_rows(name: str) -> DataFrame:
        sheet = SHEETS[name]
        report = sheet.report(txns, per=["job_id"])
        # Unranked reports sort by partition ID so that large ones can still be split across tasks.
        sort_key = (
            -F.col(sheet.ranked_by) if sheet.ranked_by else F.spark_partition_id()
        )
        return report.select(
            "job_id",
            F.lit(SHEET_NUMBERS[name]).alias("sheet_no"),
            sort_key.cast("double").alias("place"),
            F.struct(*report.columns[1:]).alias(name),
        )

    def union_by_name(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.unionByName(right_df, allowMissingColumns=True)

    return reduce(union_by_name, map(build_sheet_rows, SHEETS))


def count_sheets(workbooks_df: DataFrame) -> DataFrame:
    """Build each job's manifest by counting the rows in its sheets.

    ``total_rows`` comes from the card company report, which counts every transaction exactly once.
    """
    entries = (
        F.struct(
            F.lit(number).alias("sheet_no"),
            F.lit(name).alias("sheet_name"),
            F.count_if(F.col("sheet_no") == number).alias("sheet_rows"),
            F.sum("Card_Company_Performance.total_txns").alias("total_rows"),
        )
        for name, number in SHEET_NUMBERS.items()
    )
    manifests_df = workbooks_df.groupBy("job_id").agg(
        F.array(*entries).alias("entries")
    )
    repartitioned_df = manifests_df.repartition(
        get_shuffle_partitions(workbooks_df.sparkSession)
    )
    return repartitioned_df.select(
        "job_id", F.lit(MANIFEST).alias("sheet"), F.inline("entries")
    )


def _write(rows: DataFrame, staging_dir: str) -> None:
    rows.write.partitionBy("job_id", "sheet").parquet(staging_dir, mode="append")
