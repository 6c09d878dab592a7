"""Ingestion job: load delivered CSV files into a typed table and a quarantine table."""

import logging
from collections.abc import Collection
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from swipelake.functions.conditions import is_in_values
from swipelake.session import (
    checkpoint,
    configure_session,
    run_concurrently,
    short_lived_stages,
)
from swipelake.sources import landing
from swipelake.sources.lines import (
    parent_folder,
    list_files_in,
    list_job_files,
    read_lines,
)
from swipelake.sources.receipts import load_once, read_receipts, stage_unit_removal
from swipelake.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

JOBS_PER_BATCH = 2_000


class Ingested(NamedTuple):
    """The two output tables stored under the ingestion root."""

    transactions: VersionedTable
    quarantine: VersionedTable

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Ingested":
        """Open the latest version of both tables."""
        return cls(
            *(VersionedTable.open(spark, f"{root}/{name}") for name in cls._fields)
        )

    def new_files(self, files_df: DataFrame) -> DataFrame:
        """Return the ``file_path`` values that at least one of the tables has not ingested."""
        txn_files_df, quarantine_files_df = (
            read_receipts(table, "file_path") for table in self
        )
        return files_df.subtract(txn_files_df.intersect(quarantine_files_df))


def ingest_lines(
    lines_df: DataFrame, root: str, match_by_name: bool = False
) -> Ingested:
    """Load the files in ``lines_df`` that have not already been ingested.

    By default, a file's header must match the declared schema exactly. With ``match_by_name``,
    columns may be reordered, dropped or added, and the table schema evolves to fit. Rejected files
    and records with the wrong field count are quarantined with their path, line and reason.

    Each table tracks its own load receipts, so rerunning also recovers from a run that committed
    to only one of the two tables.
    """
    tables = Ingested.open(lines_df.sparkSession, root)
    return _load(tables, lines_df, landing.path_job_ids(), match_by_name)


def ingest_folders(
    spark: SparkSession,
    raw_root: str,
    root: str,
    match_by_name: bool = False,
    jobs_per_wave: int = JOBS_PER_BATCH,
) -> Ingested:
    """Run ``ingest_jobs`` on every job folder under ``raw_root`` that contains a new file.

    Jobs are committed in batches, so an interruption during a large backlog loses little work.
    """
    tables = Ingested.open(spark, root)
    changed_folders_df = (
        tables.new_files(list_job_files(spark, raw_root))
        .select(parent_folder())
        .distinct()
    )
    pending_folders = (row.folder for row in changed_folders_df.toLocalIterator())
    while (
        folders := list(islice(pending_folders, jobs_per_wave))
    ) or not tables.transactions.version:
        tables = ingest_jobs(spark, folders, root, match_by_name)
    return tables


def ingest_jobs(
    spark: SparkSession,
    folders: Collection[str],
    root: str,
    match_by_name: bool = False,
) -> Ingested:
    """Sync the tables with the given job folders, reading only new files.

    Rows from files that are no longer in these folders are deleted in the same commit, so a
    redelivered job replaces its earlier delivery. Otherwise behaves like ``ingest_lines``.
    """
    tables, files_df = Ingested.open(spark, root), checkpoint(
        list_files_in(spark, folders)
    )
    new_paths = [row.file_path for row in tables.new_files(files_df).collect()]

    def remove_stale_rows(table: VersionedTable) -> VersionedTable:
        receipts_df = read_receipts(table, "file_path").select("*", parent_folder())
        stale_files_df = (
            receipts_df.filter(is_in_values("folder", folders))
            .drop("folder")
            .subtract(files_df)
        )
        return (
            stage_unit_removal(table, stale_files_df)
            if new_paths and not stale_files_df.isEmpty()
            else table
        )

    tables, lines_df = Ingested(*map(remove_stale_rows, tables)), read_lines(
        spark, new_paths
    )
    tables = _load(tables, lines_df, landing.folder_job_ids(), match_by_name, files_df)
    logger.info("Ingested %d files into %s", len(new_paths), root)
    return tables


def _load(
    tables: Ingested,
    lines_df: DataFrame,
    job_ids: Column,
    match_by_name: bool,
    files_df: DataFrame | None = None,
) -> Ingested:
    spark = lines_df.sparkSession
    schema = tables.transactions.schema
    configure_session(spark)
    with short_lived_stages(spark):
        if match_by_name:
            records = landing.parse_records_by_name(
                lines_df, job_ids, schema.names if schema else ()
            )
        else:
            records = landing.parse_records_strict(lines_df, job_ids)
        source_files_df = records.files if files_df is None else files_df
        load_tasks = (
            partial(load_once, table, df, "file_path", offered=source_files_df)
            for table, df in zip(tables, records)
        )
        return Ingested(*run_concurrently(spark, load_tasks))
