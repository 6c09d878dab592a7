"""Deduplication and status upserts for redelivered transactions."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.domain import PENDING, TRANSACTION_COLUMNS
from swipelake.functions.conditions import has_status, present
from swipelake.functions.parsing import read_decimal, read_time
from swipelake.functions.periods import txn_month
from swipelake.operators.copies import flag_possible_duplicates
from swipelake.operators.joins import Lookup
from swipelake.session import run_concurrently
from swipelake.sources.dataset import cast_transaction_types
from swipelake.sources.receipts import load_once
from swipelake.sources.versioned import VersionedTable

# Natural key for matching a transaction across deliveries, since the feeds have no transaction ID.
TXN_KEY_COLUMNS = ("card_number", "txn_time", "merch_name", "amount")


class CurrentStatuses(NamedTuple):
    """The status change log and the quarantine table for rows with an incomplete key."""

    changes: VersionedTable
    quarantine: VersionedTable

    def current(self) -> DataFrame:
        """Return the latest status record for each transaction."""
        return _resolve_status_changes(self.changes.read())


def deduplicate(raw_df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Remove exact duplicates of raw rows, recording each row's first job and occurrence count.

    Jobs are ordered by ``created_at``, nulls last. Only duplicate candidates are sorted and
    shuffled.
    """
    flagged_df = flag_possible_duplicates(raw_df, TRANSACTION_COLUMNS)
    is_candidate = F.col("may_repeat")
    unique_df = flagged_df.filter(~is_candidate).select(
        *TRANSACTION_COLUMNS, "job_id", F.lit(1)
    )
    arrival_order = F.struct(F.isnull("created_at"), "created_at", "job_id")
    # The aggregation is sort-based. A leading hash key resolves most comparisons within 8 bytes.
    candidate_groups = with_delivery_time(
        flagged_df.filter(is_candidate), jobs
    ).groupBy(F.xxhash64(*TRANSACTION_COLUMNS).alias("row_hash"), *TRANSACTION_COLUMNS)
    first_job_id = F.min(arrival_order)["job_id"].alias("first_job_id")
    return (
        candidate_groups.agg(first_job_id, F.count("*").alias("copies"))
        .drop("row_hash")
        .union(unique_df)
    )


def merge_statuses(raw_df: DataFrame, jobs: DataFrame, root: str) -> CurrentStatuses:
    """Upsert rows from new jobs in ``raw_df`` into the status table at ``root``.

    The latest job takes precedence; within a job, the priority is final status, Pending, then null.
    This is a max aggregation, so jobs can be merged in any order. Loads are append-only, even for
    late-arriving data; the latest status is resolved on read and during compaction.
    """
    spark = raw_df.sparkSession

    def append_changes(table: VersionedTable, new_rows: DataFrame) -> VersionedTable:
        keyed_df = with_txn_key_columns(
            cast_transaction_types(with_delivery_time(new_rows, jobs))
        )
        latest_df = _get_latest_deliveries(
            keyed_df.filter(present(*TXN_KEY_COLUMNS)), F.count_distinct("job_id")
        )
        return table.append(latest_df).compacted(combine=_resolve_status_changes)

    def quarantine_incomplete_rows(
        table: VersionedTable, new_rows: DataFrame
    ) -> VersionedTable:
        is_incomplete = (
            ~present("card_number", "merch_name")
            | read_time(F.col("txn_datetime")).isNull()
            | read_decimal(F.col("txn_amount")).isNull()
        )
        return table.append(new_rows.filter(is_incomplete))

    status_table = VersionedTable.open(
        spark, f"{root}/current", partition_by="txn_month"
    )
    quarantine_table = VersionedTable.open(spark, f"{root}/quarantine")
    loads = [
        partial(load_once, status_table, raw_df, "job_id", append_changes),
        partial(
            load_once, quarantine_table, raw_df, "job_id", quarantine_incomplete_rows
        ),
    ]
    return CurrentStatuses(*run_concurrently(spark, loads))


def with_txn_key_columns(txns: DataFrame) -> DataFrame:
    """Rename the typed timestamp and amount columns to match ``TXN_KEY_COLUMNS``."""
    return txns.withColumnsRenamed({"txn_datetime": "txn_time", "txn_amount": "amount"})


def with_delivery_time(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the job's ``created_at`` timestamp to each row; null if the job is not in the ledger."""
    return (
        Lookup(jobs.select("job_id", "created_at"), ["job_id"]).narrowed_to(df).join(df)
    )


def _resolve_status_changes(changes: DataFrame) -> DataFrame:
    return _get_latest_deliveries(changes, F.sum("deliveries"))


def _get_latest_deliveries(df: DataFrame, delivery_count: Column) -> DataFrame:
    """Return the latest delivery of each transaction. A null ``created_at`` sorts as oldest."""
    precedence = F.struct("created_at", "job_id", ~has_status(PENDING), "txn_status")
    return (
        df.groupBy("txn_time", "amount", "card_number", "merch_name")
        .agg(F.max(precedence).alias("latest"), delivery_count.alias("deliveries"))
        .select(
            *TXN_KEY_COLUMNS,
            "latest.txn_status",
            "latest.job_id",
            "deliveries",
            "latest.created_at",
            txn_month("txn_time"),
        )
    )
