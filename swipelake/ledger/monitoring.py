"""Job health monitoring based on the ledger and its events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.domain import (
    EXTRACTED,
    FAILED,
    JOB_STATUS_TRANSITIONS,
    RUNNING,
    TRANSFORMED,
    UNFINISHED_STATUSES,
)
from swipelake.functions.conditions import any_of
from swipelake.functions.periods import MINUTE
from swipelake.functions.text import most_frequent
from swipelake.operators.sequences import block_of, add_sequence_numbers
from swipelake.session import checkpoint

# An unfinished job is considered stuck after this many seconds without an update.
STUCK_AFTER = 15 * MINUTE

_MICROS = 1_000_000


def is_stale(now: Column, timeout_seconds: int = STUCK_AFTER) -> Column:
    """Check whether ``updated_at`` is null or more than ``timeout_seconds`` before ``now``."""
    updated_micros = F.unix_micros("updated_at")
    return updated_micros.isNull() | (
        F.unix_micros(now) - updated_micros > timeout_seconds * _MICROS
    )


def build_status_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each job's status for point-in-time lookups.

    Timestamps are reported as recorded, even if null or out of order.
    """
    transitions = _get_transitions(events)
    periods = checkpoint(
        transitions.filter(
            ~F.col("status").eqNullSafe(F.col("previous.status"))
        ).select(
            "job_id",
            F.col("event_seq").alias("first_seq"),
            "status",
            F.col("event_time").alias("valid_from"),
            (F.col("group_size") - F.col("position") + 1).alias("events_left"),
        )
    )
    reverse_seq = F.bitwise_not("first_seq")
    sequenced = add_sequence_numbers(
        periods,
        ["job_id"],
        [reverse_seq],
        block_of(reverse_seq),
        carry=["valid_from", "events_left"],
    )
    next_period = F.col("previous")
    return sequenced.select(
        "job_id",
        "first_seq",
        "status",
        (F.col("events_left") - F.zeroifnull(next_period.events_left)).alias(
            "event_count"
        ),
        "valid_from",
        next_period.valid_from.alias("valid_to"),
        next_period.isNull().alias("is_current"),
    )


def audit_transitions(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Count each status transition and flag whether the job lifecycle allows it.

    A job's first event is treated as a transition from its status in ``jobs``, if any.
    """
    transition_counts = (
        _get_transitions(events)
        .groupBy(
            "job_id",
            F.col("previous.status").alias("before"),
            F.col("status").alias("after"),
        )
        .count()
    )
    from_status = F.coalesce("before", "status").alias("from_status")
    audit = (
        transition_counts.join(jobs.select("job_id", "status"), "job_id", "left")
        .groupBy(from_status, F.col("after").alias("to_status"))
        .agg(
            F.sum("count").alias("transitions"),
            F.count_distinct("job_id").alias("jobs"),
        )
    )
    is_legal = any_of(
        F.col("from_status").eqNullSafe(status)
        & F.col("to_status").isin(*next_statuses)
        for status, next_statuses in JOB_STATUS_TRANSITIONS.items()
    )
    return audit.withColumn("is_legal", is_legal)


def compute_stage_durations(
    events: DataFrame, target_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute exact daily percentiles of the time jobs spend extracting, waiting and reporting.

    A stage ends at the job's next event. Stages that are still open or have null or out-of-order
    timestamps are excluded.
    """
    start_event = F.col("previous")
    micros = F.col("micros")
    duration_counts = checkpoint(
        _get_transitions(events)
        .filter(
            start_event.status.isin(*UNFINISHED_STATUSES)
            & (F.col("event_time") >= start_event.event_time)
        )
        .groupBy(
            F.to_date(start_event.event_time).alias("stage_date"),
            start_event.status.alias("status"),
            (F.unix_micros("event_time") - F.unix_micros(start_event.event_time)).alias(
                "micros"
            ),
        )
        .count()
    )
    stage_key = ["stage_date", "status"]
    ranked = add_sequence_numbers(
        duration_counts, stage_key, [micros], F.floor(micros / _MICROS), weight="count"
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("position") * 100 >= F.col("group_size") * percent
        return F.min(F.when(reaches_percentile, micros)) / _MICROS

    exceeds_target = micros > target_seconds * _MICROS
    return ranked.groupBy(*stage_key).agg(
        F.sum("count").alias("stays"),
        percentile(50).alias("median_seconds"),
        percentile(95).alias("p95_seconds"),
        (F.max(micros) / _MICROS).alias("max_seconds"),
        F.sum(F.when(exceeds_target, F.col("count")).otherwise(0)).alias("over_target"),
    )


def compute_daily_health(
    jobs: DataFrame, stuck_after_seconds: int = STUCK_AFTER
) -> DataFrame:
    """Count finished, failed and stuck jobs per day and feed, with the most frequent error.

    A job is stuck if it is unfinished and stale relative to the latest update in the ledger.
    """
    status = F.col("status")
    latest_update = jobs.agg(F.max("updated_at")).scalar()
    is_stuck = status.isin(*UNFINISHED_STATUSES) & is_stale(
        latest_update, stuck_after_seconds
    )
    counts_by_error = (
        jobs.withColumn("is_stuck", is_stuck)
        .groupBy(
            F.to_date("created_at").alias("created_date"),
            "job_name",
            F.when(status == FAILED, F.col("error_message")).alias("error"),
        )
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(status == TRANSFORMED).alias("transformed"),
            F.count_if(status == FAILED).alias("failed"),
            F.count_if("is_stuck").alias("stuck"),
        )
    )
    return counts_by_error.groupBy("created_date", "job_name").agg(
        *(
            F.sum(name).alias(name)
            for name in ("jobs", "transformed", "failed", "stuck")
        ),
        most_frequent(F.col("error"), F.col("jobs")).alias("top_error"),
    )


def reconcile_job_data(jobs: DataFrame, txns: DataFrame) -> DataFrame:
    """Count rows per job and flag mismatches between the ledger and the data."""
    registered_jobs = jobs.select("job_id", "status", F.lit(True).alias("is_listed"))
    status = F.col("status")
    has_rows = F.isnotnull("count")
    is_published = F.coalesce(
        status.isin(EXTRACTED, RUNNING, TRANSFORMED), F.lit(False)
    )
    finding = (
        F.when(F.isnull("is_listed"), "unregistered")
        .when(status.isin(EXTRACTED, RUNNING) & ~has_rows, "missing_data")
        .when(has_rows & ~is_published, "unpublished_data")
        .otherwise("ok")
    )
    return registered_jobs.join(
        txns.groupBy("job_id").count(), "job_id", "full"
    ).select(
        "job_id",
        "status",
        F.zeroifnull("count").alias("row_count"),
        finding.alias("finding"),
    )


def _get_transitions(events: DataFrame) -> DataFrame:
    """Deduplicate events and add each one's position and previous event within its job."""
    distinct_events = events.select(
        "job_id", "event_seq", "status", "event_time"
    ).distinct()
    return add_sequence_numbers(
        distinct_events,
        ["job_id"],
        ["event_seq"],
        block_of("event_seq"),
        carry=["status", "event_time"],
    )
