"""Per-delivery data quality checks: row validity, late arrivals and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipelake.domain import TRANSACTION_COLUMNS, TRANSACTION_STATUSES
from swipelake.functions.conditions import has_status, present
from swipelake.functions.parsing import is_unparseable, read_decimal, read_time
from swipelake.functions.periods import txn_date
from swipelake.functions.text import fingerprint
from swipelake.operators.joins import join_lookup
from swipelake.session import checkpoint
from swipelake.sources.versioned import VersionedTable

DRIFT_FIELDS = ("merch_cat", "pay_meth", "card_company", "txn_status")


def job_metrics(raw_df: DataFrame, min_clean_percent: int = 90) -> DataFrame:
    """Count invalid and duplicate rows per job and flag whether it meets the quality threshold."""
    amount = F.col("txn_amount")
    txn_time = F.col("txn_datetime")
    violations = {
        "incomplete_rows": ~present(*TRANSACTION_COLUMNS),
        "unreadable_rows": is_unparseable(amount, read_decimal(amount))
        | is_unparseable(txn_time, read_time(txn_time)),
        "unknown_status_rows": present("txn_status")
        & ~has_status(*TRANSACTION_STATUSES),
    }
    # Detect duplicates by fingerprint to avoid shuffling full rows.
    fingerprint_counts_df = raw_df.groupBy(
        "job_id",
        fingerprint(*TRANSACTION_COLUMNS).alias("fingerprint"),
        *(condition.alias(name) for name, condition in violations.items()),
    ).count()
    flags = {name: F.col(name) for name in violations} | {
        "clean_rows": ~F.greatest(*violations)
    }
    metrics_df = fingerprint_counts_df.groupBy("job_id").agg(
        F.sum("count").alias("row_count"),
        *(
            F.sum(flag.cast("int") * F.col("count")).alias(name)
            for name, flag in flags.items()
        ),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
    )
    passed = F.col("clean_rows") * 100 >= F.col("row_count") * min_clean_percent
    return metrics_df.withColumn("passed", passed)


def store_job_metrics(raw_df: DataFrame, root: str) -> VersionedTable:
    """Compute quality metrics for the jobs in ``raw_df`` and upsert them by ``job_id``."""
    table = VersionedTable.open(raw_df.sparkSession, root)
    return table.upsert(job_metrics(raw_df), ["job_id"]).commit()


def late_arrival_profile(txns_df: DataFrame, jobs_df: DataFrame) -> DataFrame:
    """Return row counts and their cumulative share by days from transaction to delivery.

    The share shows how long to accept late data for a date. It is null when the delay is unknown.
    """
    deliveries_df = jobs_df.select(
        "job_id", F.to_date("created_at").alias("delivered_on")
    )
    delays_df = (
        txns_df.groupBy("job_id", txn_date())
        .count()
        .join(deliveries_df, "job_id", "left")
        .groupBy(F.datediff("delivered_on", "txn_date").alias("days_late"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("job_id").alias("job_count"),
        )
    )
    # The window has one row per delay in days, so it is bounded by date range, not data volume.
    window = Window.partitionBy(F.isnotnull("days_late"))
    share = F.sum("row_count").over(window.orderBy("days_late")) / F.sum(
        "row_count"
    ).over(window)
    return delays_df.withColumn(
        "cumulative_share", F.when(F.isnotnull("days_late"), share)
    )


def distribution_drift(
    raw_df: DataFrame, fields: Sequence[str] = DRIFT_FIELDS
) -> DataFrame:
    """Return each job's total variation distance (0 to 1) from the overall distribution, per field.

    Positive and negative differences in share have equal totals, so the distance is the sum of the
    positive differences alone. Values absent from a job therefore do not need to be enumerated.
    """
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("field_name", "field_value").alias("value")
    job_counts_df = checkpoint(
        raw_df.unpivot(["job_id"], list(fields), "field_name", "field_value")
        .groupBy("job_id", "field_name", "field_value")
        .count()
        .select("job_id", "field_name", join_key, "count")
    )
    overall_counts_df = job_counts_df.groupBy("value").agg(
        F.sum("count").alias("overall")
    )
    first_field_df = job_counts_df.filter(F.col("field_name") == fields[0])
    job_sizes_df = first_field_df.groupBy("job_id").agg(
        F.sum("count").alias("row_count")
    )
    joined_df = join_lookup(
        join_lookup(job_counts_df, overall_counts_df, ["value"]),
        job_sizes_df,
        ["job_id"],
    ).withColumn("all_rows", first_field_df.agg(F.sum("count")).scalar())

    # Compare shares by cross-multiplying integer counts, so identical distributions give exactly 0.
    def multiply_exact(left: str, right: str):
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    positive_diff = F.greatest(
        multiply_exact("count", "all_rows") - multiply_exact("overall", "row_count"),
        F.lit(0),
    )
    drift = F.sum(positive_diff).cast("double") / F.max(
        multiply_exact("row_count", "all_rows")
    ).cast("double")
    return joined_df.groupBy("job_id", "field_name", "row_count").agg(
        drift.alias("drift")
    )
