"""Incremental loads that update tables job by job, without a full reload."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.domain import BILLING_CYCLES, FAILED
from swipelake.functions.money import total
from swipelake.functions.periods import txn_date
from swipelake.operators.joins import Lookup, join_null_safe
from swipelake.reports.standard import MERCHANT, merchant_totals
from swipelake.sources.job_folders import ROWS_PER_FILE
from swipelake.sources.receipts import load_once, readmit_units, withdraw_units
from swipelake.sources.versioned import VersionedTable


def filter_by_jobs(txns: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the transactions whose ``job_id`` is in ``jobs``."""
    return Lookup(jobs.select("job_id"), ["job_id"]).select_from(txns)


def load_by_date(txns: DataFrame, root: str) -> VersionedTable:
    """Append rows from new jobs to a table partitioned by ``txn_date``.

    Even late-arriving rows only add files to their own date partition. Rows without a timestamp
    go to the null partition.
    """
    table = VersionedTable.open(txns.sparkSession, root, partition_by="txn_date")
    return load_once(table, txns.select("*", txn_date()), "job_id")


def load_by_cycle(txns: DataFrame, root: str) -> VersionedTable:
    """Append new jobs' rows to a table partitioned by ``billing_cycle`` (a month or "unknown")."""
    raw_cycle = F.col("bill_cyc")
    cycle = F.when(raw_cycle.isin(*BILLING_CYCLES), raw_cycle).otherwise("unknown")
    table = VersionedTable.open(txns.sparkSession, root, partition_by="billing_cycle")
    return load_once(table, txns.withColumn("billing_cycle", cycle), "job_id")


def roll_back_failed_jobs(table: VersionedTable, jobs: DataFrame) -> VersionedTable:
    """Delete FAILED jobs' rows from a transaction table without rewriting unaffected directories.

    Later loads skip these jobs until ``readmit_recovered_jobs`` finds they are no longer FAILED.
    """
    return withdraw_units(table, _get_failed_job_ids(jobs))


def readmit_recovered_jobs(root: str, jobs: DataFrame) -> VersionedTable:
    """Make rolled-back jobs that are no longer FAILED eligible for the next load."""
    return readmit_units(
        VersionedTable.open(jobs.sparkSession, root), _get_failed_job_ids(jobs)
    )


def compact_months(
    spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact small files in each ``txn_month`` partition and return its totals and file stats."""
    original = VersionedTable.open(spark, root)
    if (compacted := original.in_full_files(rows_per_file)) is not original:
        compacted = compacted.commit()

    def get_file_stats(table: VersionedTable, *aggregations: Column) -> DataFrame:
        month = F.col("partition").try_cast("date").alias("txn_month")
        return table.file_sizes().groupBy(month).agg(*aggregations)

    totals = (
        compacted.read()
        .groupBy("txn_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("job_id").alias("job_count"),
            total().alias("total_amount"),
        )
    )
    stats_before = get_file_stats(original, F.count("*").alias("files_before"))
    max_file_rows = F.max("rows").alias("largest_file_rows")
    stats_after = get_file_stats(
        compacted, F.count("*").alias("files_after"), max_file_rows
    )
    return join_null_safe(
        join_null_safe(totals, stats_before, ["txn_month"]), stats_after, ["txn_month"]
    )


def merge_merchant_totals(txns: DataFrame, root: str) -> VersionedTable:
    """Merge new jobs into the stored aggregates used by the merchant report."""

    def combine_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        by_merchant = existing_df.unionByName(new_df).groupBy(*MERCHANT)
        return by_merchant.agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_txns", "approved_txns", "amount_count")
            ),
            total("amount_sum").alias("amount_sum"),
        )

    def upsert_totals(table: VersionedTable, new_rows: DataFrame) -> VersionedTable:
        return table.merge(merchant_totals(new_rows), combine_totals)

    return load_once(
        VersionedTable.open(txns.sparkSession, root), txns, "job_id", upsert_totals
    )


def _get_failed_job_ids(jobs: DataFrame) -> DataFrame:
    return jobs.filter(F.col("status") == FAILED).select("job_id")
