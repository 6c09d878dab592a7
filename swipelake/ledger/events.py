"""Merge ledger events into the current state of each job.

A job's events are ordered only by ``event_seq`` because writer clocks are unreliable. Only the
first insert and the latest updates affect its state, so a single aggregation replaces a replay.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.domain import CREATED
from swipelake.operators.copies import deduplicate_by_key

# Sequence numbers of the events that inserted a job, last updated it and last set its output path.
# Tracking them makes it safe to merge duplicate and late-arriving events.
SEQUENCE_COLUMNS = ("created_seq", "updated_seq", "output_seq")


def merge_events(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert events into ``jobs``, a ledger that includes the ``SEQUENCE_COLUMNS``.

    CREATED inserts a job if it does not exist. Any other status updates a job that exists at that
    point, overwriting its status, error message and timestamp. The output path is overwritten only
    by a non-null value.
    """
    is_insert = F.col("status") == CREATED
    sets_output = ~is_insert & F.isnotnull("processed_path")
    changes = events.groupBy("job_id").agg(
        _select_event(F.min_by, is_insert, "job_name", "raw_path", "event_time").alias(
            "insert"
        ),
        _select_event(
            F.max_by, ~is_insert, "status", "error_message", "event_time"
        ).alias("update"),
        _select_event(F.max_by, sets_output, "processed_path").alias("output"),
    )
    insert = F.col("insert")
    update = F.col("update")
    output = F.col("output")
    job_exists = F.isnotnull("known")
    joined = jobs.withColumn("known", F.lit(True)).join(changes, "job_id", "full")

    merged = update_where(
        joined.filter(job_exists | insert.isNotNull()),
        ~job_exists,
        job_name=insert.job_name,
        status=F.lit(CREATED),
        raw_path=insert.raw_path,
        created_at=insert.event_time,
        updated_at=insert.event_time,
        **dict.fromkeys(SEQUENCE_COLUMNS, insert.event_seq),
    )
    merged = update_where(
        merged,
        _is_newer(update, "updated_seq"),
        status=update.status,
        error_message=update.error_message,
        updated_at=update.event_time,
        updated_seq=update.event_seq,
    )
    merged = update_where(
        merged,
        _is_newer(output, "output_seq"),
        processed_path=output.processed_path,
        output_seq=output.event_seq,
    )
    return merged.select(*jobs.columns)


def rejected_inserts(merged: DataFrame, events: DataFrame) -> DataFrame:
    """Return the distinct CREATED events that were rejected because the job already existed."""
    accepted_seqs = merged.select(F.col("created_seq").alias("event_seq")).dropna()
    inserts = events.filter(F.col("status") == CREATED).distinct()
    return inserts.join(accepted_seqs, "event_seq", "left_anti")


def get_latest_state(events: DataFrame) -> DataFrame:
    """Derive each job's latest state from batch or streaming events, even without an insert."""
    output_seq = F.when(F.isnotnull("processed_path"), F.col("event_seq"))
    return (
        deduplicate_by_key(events.drop("job_name", "raw_path"), "event_seq")
        .groupBy("job_id")
        .agg(
            F.max("event_seq").alias("last_seq"),
            F.max_by("status", "event_seq").alias("status"),
            F.max_by("processed_path", output_seq).alias("processed_path"),
            F.max_by("error_message", "event_seq").alias("error_message"),
            F.max_by("event_time", "event_seq").alias("updated_at"),
            F.count("*").alias("event_count"),
        )
    )


def update_where(jobs: DataFrame, condition: Column, **values: Column) -> DataFrame:
    """Update the given columns in rows that match ``condition``."""
    return jobs.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def _select_event(agg_func, condition: Column, *columns: str) -> Column:
    """Return a struct of columns from the first or last matching event, or null if none matches."""
    return agg_func(
        F.struct("event_seq", *columns), F.when(condition, F.col("event_seq"))
    )


def _is_newer(event: Column, seq_col: str) -> Column:
    return event.isNotNull() & (F.isnull(seq_col) | (event.event_seq > F.col(seq_col)))
