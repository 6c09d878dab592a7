"""Entry points for running the warehouse loads on a dataset.

Each load writes its tables under ``root`` and reads its result back from them. Rerunning with the
same root updates the tables. If no root is given, a new directory in shared storage is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.domain import EXTRACTED, TRANSFORMED
from swipelake.functions.money import total
from swipelake.functions.periods import txn_month
from swipelake.operators.joins import join_null_safe
from swipelake.reports.standard import MERCHANT, merchant_metrics
from swipelake.session import run_folder
from swipelake.sources.dataset import read_table, read_transactions
from swipelake.sources.lookups import read_lookup_tables
from swipelake.sources.schema import specs_from_table
from swipelake.sources.versioned import publish
from swipelake.warehouse import (
    cleansing,
    curated,
    incremental,
    redeliveries,
    segments,
    settlements,
)
from swipelake.warehouse.incremental import filter_by_jobs
from swipelake.warehouse.star import StarSchema


def typed_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish all transactions with typed columns and flags for unparseable values."""
    typed_df = curated.cast_with_error_flags(read_table(spark, data_dir, "card_txns"))
    table = publish(
        typed_df.select("*", txn_month()),
        root or run_folder(spark, "typed"),
        "txn_month",
    )
    return table.read().drop("txn_month")


def masked_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    secret: bytes | None = None,
) -> DataFrame:
    """Publish PII-masked transactions for analysts, using the session's secret by default."""
    secret = secret or curated.get_masking_secret(spark)
    masked_df = curated.masked(read_transactions(spark, data_dir), secret)
    return publish(masked_df, root or run_folder(spark, "masked")).read()


def deduplicate_deliveries(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish deduplicated raw rows, each with its occurrence count and first job ID."""
    deduped_df = redeliveries.deduplicate(
        read_table(spark, data_dir, "card_txns"),
        read_table(spark, data_dir, "job_ledger"),
    )
    return publish(deduped_df, root or run_folder(spark, "deduplicated")).read()


def transaction_status_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load TRANSFORMED jobs, upsert the rest, and return each transaction's current status."""
    root = root or run_folder(spark, "statuses")
    raw_df = read_table(spark, data_dir, "card_txns")
    jobs = read_table(spark, data_dir, "job_ledger")
    redeliveries.merge_statuses(
        filter_by_jobs(raw_df, _filter_by_status(jobs, TRANSFORMED)), jobs, root
    )
    current_df = redeliveries.merge_statuses(raw_df, jobs, root).current()
    return current_df.select(
        *redeliveries.TXN_KEY_COLUMNS, "txn_status", "job_id", "deliveries"
    )


def curated_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish validated, repaired and deduplicated transactions with their resolved status."""
    merchant_lookup = read_lookup_tables(spark, data_dir).filter(
        F.col("list_name") == "merchant"
    )
    published = cleansing.publish_curated(
        read_table(spark, data_dir, "card_txns"),
        read_table(spark, data_dir, "job_ledger"),
        specs_from_table(read_table(spark, data_dir, "field_specs")),
        merchant_lookup.select("list_value"),
        root or run_folder(spark, "curated"),
    )
    return published.transactions.read().drop("txn_month")


def pending_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes and settlement latency of pending transactions by month."""
    return settlements.pending_outcomes(
        read_transactions(spark, data_dir), read_table(spark, data_dir, "job_ledger")
    )


def revenue_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue overstatement per category from duplicates and superseded pending rows."""
    return settlements.revenue_overstatement(read_transactions(spark, data_dir))


def incremental_load_by_date(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load TRANSFORMED jobs, append EXTRACTED jobs, and return load stats per date partition."""
    root = root or run_folder(spark, "by-date")
    txns = read_transactions(spark, data_dir)
    jobs = read_table(spark, data_dir, "job_ledger")
    initial_table = incremental.load_by_date(
        filter_by_jobs(txns, _filter_by_status(jobs, TRANSFORMED)), root
    )
    final_table = incremental.load_by_date(
        filter_by_jobs(txns, _filter_by_status(jobs, EXTRACTED)), root
    )

    is_added = F.col("is_added")
    initial_df = initial_table.read().withColumn("is_added", F.lit(False))
    added_df = (
        final_table.since(initial_table).read().withColumn("is_added", F.lit(True))
    )
    return (
        initial_df.unionByName(added_df)
        .groupBy("txn_date")
        .agg(
            F.count_if(~is_added).alias("initial_rows"),
            F.count_if(is_added).alias("added_rows"),
            F.count_distinct("job_id").alias("job_count"),
            total().alias("total_amount"),
        )
    )


def failed_job_rollback(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load all rows by billing cycle, roll back failed jobs, and compare the two versions."""
    root = root or run_folder(spark, "cycles")
    jobs = read_table(spark, data_dir, "job_ledger")
    incremental.readmit_recovered_jobs(root, jobs)
    loaded_table = incremental.load_by_cycle(read_transactions(spark, data_dir), root)
    rolled_back_table = incremental.roll_back_failed_jobs(loaded_table, jobs)

    stats_before = (
        loaded_table.read()
        .groupBy("billing_cycle")
        .agg(F.count("*").alias("rows_before"))
    )
    by_cycle = rolled_back_table.read().groupBy("billing_cycle")
    stats_after = by_cycle.agg(
        F.count("*").alias("rows_after"), total().alias("amount_after")
    )
    return (
        stats_before.join(stats_after, "billing_cycle", "left")
        .fillna(0, ["rows_after"])
        .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
        .select(
            "billing_cycle", "rows_before", "rows_removed", "rows_after", "amount_after"
        )
    )


def incremental_merchant_performance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the merchant report incrementally: aggregate TRANSFORMED jobs, then merge the rest."""
    root = root or run_folder(spark, "merchant-totals")
    txns = read_transactions(spark, data_dir)
    jobs = read_table(spark, data_dir, "job_ledger")
    initial_txns = filter_by_jobs(txns, _filter_by_status(jobs, TRANSFORMED))
    previous_totals = incremental.merge_merchant_totals(initial_txns, root).read()
    current_totals = incremental.merge_merchant_totals(txns, root).read()

    previous_counts = previous_totals.select(
        *MERCHANT, F.col("total_txns").alias("earlier_txns")
    )
    new_txn_count = F.col("total_txns") - F.zeroifnull("earlier_txns")
    return join_null_safe(current_totals, previous_counts, MERCHANT, "left").select(
        *MERCHANT, "total_txns", new_txn_count.alias("new_txns"), *merchant_metrics()
    )


def segments_time_travel(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-07-01 00:00:00",
    root: str | None = None,
) -> DataFrame:
    """Return segment changes since the table version built from jobs created before ``as_of``."""
    root = root or run_folder(spark, "segments")
    txns = read_transactions(spark, data_dir)
    jobs = read_table(spark, data_dir, "job_ledger")
    jobs_before_cutoff = jobs.filter(
        F.col("created_at") < F.lit(as_of).cast("timestamp")
    )
    old_version = segments.publish_segments(
        filter_by_jobs(txns, jobs_before_cutoff), root
    )
    new_version = segments.publish_segments(txns, root)
    return segments.segment_changes(spark, root, old_version, new_version)


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month ranges in which each customer was Low-Value, Regular or Premium."""
    return segments.segment_history(read_transactions(spark, data_dir))


def star_schema_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the dashboard star schema and summarize it by month, card company and category."""
    warehouse = StarSchema(spark, root or run_folder(spark, "star"))
    warehouse.load(read_transactions(spark, data_dir))
    return warehouse.monthly_summary()


def _filter_by_status(jobs: DataFrame, status: str) -> DataFrame:
    return jobs.filter(F.col("status") == status)
