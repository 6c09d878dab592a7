"""Streaming jobs that keep the transaction table and job states up to date."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.domain import TRANSACTION_COLUMNS
from swipelake.functions.money import total
from swipelake.functions.text import fingerprint
from swipelake.ledger.events import get_latest_state
from swipelake.operators.copies import deduplicate_by_key
from swipelake.plans.ingestion import JOBS_PER_BATCH, Ingested, ingest_jobs
from swipelake.sources.dataset import TABLES, cast_transaction_types
from swipelake.sources.lines import parent_folder, stream_job_files
from swipelake.sources.literals import no_rows
from swipelake.sources.versioned import VersionedTable
from swipelake.streaming.sinks import (
    StreamJob,
    append_to_files,
    apply_to_table,
    for_each_batch,
)


def pick_up_jobs(
    spark: SparkSession, raw_root: str, root: str, files_per_batch: int = JOBS_PER_BATCH
) -> StreamJob:
    """Ingest new files in the job directories under ``raw_root`` using ``ingest_jobs``.

    Invalid files and lines are quarantined without failing the stream, and a redelivered job
    replaces its existing rows. The tables' receipts make batch replays idempotent.
    """

    def ingest_batch(batch_df: DataFrame) -> None:
        # Safe to collect: bounded by the number of files in the batch.
        ingest_jobs(spark, [row.folder for row in batch_df.distinct().collect()], root)

    def read_transactions() -> DataFrame:
        table = Ingested.open(spark, root).transactions
        if table.version == 0:
            return cast_transaction_types(no_rows(spark, TABLES["card_txns"]))
        return table.read().drop("file_path")

    folders_df = stream_job_files(spark, raw_root, files_per_batch).select(
        parent_folder()
    )
    return for_each_batch(folders_df, root, ingest_batch, read_transactions)


def compute_ingestion_totals(txns: DataFrame) -> DataFrame:
    """Compute control totals for the ingested transactions, one row per job."""
    return txns.groupBy("job_id").agg(
        F.count("*").alias("row_count"),
        total().alias("total_amount"),
        F.min("txn_datetime").alias("first_time"),
        F.max("txn_datetime").alias("last_time"),
    )


def first_copies(raw_df: DataFrame, root: str) -> StreamJob:
    """Deduplicate, cast and append raw transactions, no matter how late a duplicate arrives.

    State can never be evicted, so it holds only a 16-byte fingerprint of each row.
    """
    hashed_df = raw_df.withColumn("fingerprint", fingerprint(*TRANSACTION_COLUMNS))
    deduplicated_df = deduplicate_by_key(hashed_df, "fingerprint").drop("fingerprint")
    return append_to_files(cast_transaction_types(deduplicated_df), root)


def job_states(events_df: DataFrame, root: str) -> StreamJob:
    """Maintain the latest state of each job. Late or duplicate events cannot roll it back.

    Each batch appends its updated states, which supersede earlier ones (merge-on-read).
    """

    def upsert(table: VersionedTable, updates_df: DataFrame) -> VersionedTable:
        return table.append(updates_df).compacted(combine=_get_latest_job_states)

    job = apply_to_table(get_latest_state(events_df), root, "update", upsert)
    return replace(job, read=lambda: _get_latest_job_states(job.read()))


def _get_latest_job_states(states: DataFrame) -> DataFrame:
    latest_state = F.max_by(F.struct("*"), "event_count").alias("current")
    return states.groupBy("job_id").agg(latest_state).select("current.*")
