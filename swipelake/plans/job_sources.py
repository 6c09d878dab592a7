"""Sources that supply the report job with the transactions of its claimed jobs."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.domain import APPROVED, EXTRACTED, RUNNING
from swipelake.functions.conditions import has_status, is_in_values
from swipelake.functions.money import coalesce_zero, total
from swipelake.ledger.store import Claim, JobLedger
from swipelake.operators.joins import Lookup
from swipelake.session import run_concurrently, stage
from swipelake.sources import files, landing
from swipelake.sources.job_folders import job_folder
from swipelake.sources.lines import as_file_path, parent_folder, read_lines
from swipelake.sources.receipts import load_once
from swipelake.sources.versioned import VersionedTable, retrying

# Returns typed transactions with ``job_id``, including all rows of the claimed jobs. The result is
# scanned once per report, so it should be backed by columnar files with little unrelated data.
JobSource = Callable[[Sequence[Claim]], DataFrame]

# Returns the claimed jobs' file lines and an expression mapping ``file_path`` to its job IDs.
DeliveryReader = Callable[[Sequence[Claim]], tuple[DataFrame, Column]]


class TableSource:
    """A ``JobSource`` that scans a full-history table once for the entire backlog."""

    def __init__(self, txns_df: DataFrame, ledger: JobLedger, take_over: bool = False):
        statuses = (EXTRACTED, RUNNING) if take_over else (EXTRACTED,)
        pending_df = ledger.jobs().filter(F.col("status").isin(*statuses))
        self.txns = txns_df
        self.jobs = Lookup(pending_df.select("job_id"), ["job_id"])
        self.backlog = stage(self.jobs.select_from(txns_df))

    def __call__(self, claims: Sequence[Claim]) -> DataFrame:
        is_claimed = is_in_values("job_id", [claim.job_id for claim in claims])
        if self.jobs.rows.filter(is_claimed).count() < len(claims):
            return stage(self.txns.filter(is_claimed))
        is_full_backlog = len(claims) == self.jobs.row_count
        return (
            self.backlog if is_full_backlog else stage(self.backlog.filter(is_claimed))
        )


class LandingSource:
    """A ``JobSource`` that loads delivered files.

    Invalid files and records are quarantined, and per-job control totals go to an intake table.
    """

    _INTAKE = "job_id string, accepted_files bigint, rejected_files bigint, approved_amount decimal(22,2)"

    def __init__(self, spark: SparkSession, delivery_reader: DeliveryReader, root: str):
        self.spark = spark
        self.deliveries = delivery_reader
        self.root = root

    def __call__(self, claims: Sequence[Claim]) -> DataFrame:
        records = landing.parse_records_strict(*self.deliveries(claims))
        write_tasks = (
            partial(write, records) for write in (self._set_aside, self._note_intake)
        )
        run_concurrently(self.spark, write_tasks)
        return records.loaded

    def quarantine(self) -> VersionedTable:
        """Open the table of rejected lines, with their file paths and rejection reasons."""
        return VersionedTable.open(self.spark, f"{self.root}/quarantine")

    def intake(self) -> VersionedTable:
        """Open the table of accepted and rejected file counts and approved amount per job.

        Only jobs with data files are included.
        """
        return VersionedTable.open(
            self.spark, f"{self.root}/intake", schema=self._INTAKE
        )

    @retrying
    def _set_aside(self, records: landing.ParsedRecords) -> None:
        load_once(
            self.quarantine(), records.quarantined, "file_path", offered=records.files
        )

    @retrying
    def _note_intake(self, records: landing.ParsedRecords) -> None:
        file_counts_df = records.files.groupBy("job_id").agg(
            F.count_if("is_accepted").alias("accepted_files"),
            F.count_if(~F.col("is_accepted")).alias("rejected_files"),
        )
        approved_df = records.loaded.filter(has_status(APPROVED))
        amounts_df = approved_df.groupBy("job_id").agg(total().alias("amount"))
        totals_df = file_counts_df.join(amounts_df, "job_id", "left").select(
            *file_counts_df.columns,
            coalesce_zero(F.col("amount")).alias("approved_amount"),
        )
        self.intake().upsert(totals_df, ["job_id"]).commit()


def files_at_raw_paths(
    spark: SparkSession, raw_root: str | None = None
) -> DeliveryReader:
    """Return a reader for each job's raw path, defaulting to its folder under ``raw_root``."""

    def read_deliveries(claims: Sequence[Claim]) -> tuple[DataFrame, Column]:
        job_paths = (
            (job_id, path or raw_root and job_folder(raw_root, job_id))
            for job_id, path in claims
        )
        existing_paths = [
            (job_id, path)
            for job_id, path in job_paths
            if path and files.exists(spark, path)
        ]
        jobs_by_folder = _group_jobs_by_folder(
            (job_id, as_file_path(spark, path)) for job_id, path in existing_paths
        )
        return read_lines(spark, list(jobs_by_folder)), _job_ids_for_file(
            jobs_by_folder
        )

    return read_deliveries


def lines_at_raw_paths(lines_df: DataFrame) -> DeliveryReader:
    """Return a reader that filters ``lines_df`` to files directly under each job's raw path."""

    def read_deliveries(claims: Sequence[Claim]) -> tuple[DataFrame, Column]:
        jobs_by_folder = _group_jobs_by_folder(
            (job_id, path.rstrip("/")) for job_id, path in claims if path is not None
        )
        claimed_df = lines_df.select("*", parent_folder()).filter(
            is_in_values("folder", jobs_by_folder)
        )
        return claimed_df.drop("folder"), _job_ids_for_file(jobs_by_folder)

    return read_deliveries


def lines_in_job_folders(lines_df: DataFrame) -> DeliveryReader:
    """Return a reader that filters ``lines_df`` to folders named after each job, under any root."""

    def read_deliveries(claims: Sequence[Claim]) -> tuple[DataFrame, Column]:
        is_claimed = is_in_values("job_id", [claim.job_id for claim in claims])
        claimed_df = lines_df.select("*", landing.path_job_id()).filter(is_claimed)
        return claimed_df.drop("job_id"), landing.path_job_ids()

    return read_deliveries


def _group_jobs_by_folder(
    job_folders: Iterable[tuple[str, str]],
) -> dict[str, list[str]]:
    jobs_by_folder = defaultdict(list)
    for job_id, folder in job_folders:
        jobs_by_folder[folder].append(job_id)
    return jobs_by_folder


def _job_ids_for_file(jobs_by_folder: dict[str, list[str]]) -> Column:
    return F.from_json(F.lit(json.dumps(jobs_by_folder)), "map<string,array<string>>")[
        parent_folder()
    ]
