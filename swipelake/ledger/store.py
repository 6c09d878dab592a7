"""Persistent job ledger shared by the extraction job and any number of report workers.

Unfinished and finished jobs are stored in separate partitions. Claiming or finishing jobs rewrites
only the unfinished partition, and occasionally compacts small folders in the finished partition.

A claimed job stores the worker ID of the ``JobLedger`` instance that claimed it, so each worker
needs its own instance. A worker can only heartbeat and finish jobs that it still owns.
"""

import logging
import threading
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipelake.domain import CREATED, EXTRACTED, FAILED, RUNNING, UNFINISHED_STATUSES
from swipelake.functions.conditions import is_in_values
from swipelake.ledger.events import (
    SEQUENCE_COLUMNS,
    merge_events,
    rejected_inserts,
    update_where,
)
from swipelake.ledger.monitoring import STUCK_AFTER, is_stale
from swipelake.sources.dataset import TABLES
from swipelake.sources.literals import create_literal_df
from swipelake.sources.versioned import VersionedTable, retrying

logger = logging.getLogger(__name__)

JOBS_PER_CLAIM = 5
HEARTBEAT_SECONDS = STUCK_AFTER / 5

# The partition column and its two values.
_PHASE, _OPEN, _CLOSED = "phase", "open", "closed"
_WORKER_COLUMN = "claimed_by"


class Claim(NamedTuple):
    """A job claimed by a worker, with the path to its raw input."""

    job_id: str
    raw_path: str | None


class Outcome(NamedTuple):
    """A job's resulting status, with an optional output path and error message."""

    job_id: str
    status: str
    processed_path: str | None = None
    error_message: str | None = None

    @classmethod
    def failure(cls, job_id: str, error: Exception) -> "Outcome":
        """Create a FAILED outcome from an exception."""
        return cls(job_id, FAILED, error_message=f"{type(error).__name__}: {error}")


class JobLedger:
    """A table with one row per job, updated atomically using optimistic concurrency control."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        sequence_ddl = ", ".join(f"{name} bigint" for name in SEQUENCE_COLUMNS)
        internal_ddl = f"{sequence_ddl}, {_WORKER_COLUMN} string, {_PHASE} string"
        self._schema = StructType.fromDDL(f"{TABLES['job_ledger']}, {internal_ddl}")
        self._worker = uuid.uuid4().hex

    @classmethod
    def create(
        cls, root: str, jobs_df: DataFrame, exist_ok: bool = False
    ) -> "JobLedger":
        """Create a ledger from existing job rows. Missing columns default to null.

        With ``exist_ok``, an existing ledger at ``root`` is returned unchanged.
        """
        ledger = cls(jobs_df.sparkSession, root)
        if not (exist_ok and ledger._open().version):
            columns = [name for name in ledger._schema.names if name in jobs_df.columns]
            ledger._open(version=0).append(
                _with_phase(jobs_df.select(*columns))
            ).commit()
        return ledger

    def jobs(self) -> DataFrame:
        """Return the latest snapshot of the ledger, without internal columns."""
        return self._open().read().drop(*SEQUENCE_COLUMNS, _WORKER_COLUMN, _PHASE)

    @retrying
    def register(self, job_id: str, job_name: str, raw_path: str) -> None:
        """Insert a new job as CREATED. Raise ``ValueError`` if the ID already exists."""
        table = self._open()
        if not table.read().filter(F.col("job_id") == job_id).isEmpty():
            raise ValueError(f"Job {job_id} is registered already.")
        job = {
            "job_id": job_id,
            "job_name": job_name,
            "status": CREATED,
            "raw_path": raw_path,
        }
        timestamps = dict.fromkeys(["created_at", "updated_at"], F.current_timestamp())
        new_job_df = create_literal_df(self.spark, [job], self._schema).withColumns(
            timestamps
        )
        table.append(_with_phase(new_job_df)).commit()

    @retrying
    def record(self, outcomes: Collection[Outcome]) -> None:
        """Update jobs with their outcomes. A ``processed_path`` of None keeps the existing path."""
        table = self._open()
        job_ids = {outcome.job_id for outcome in outcomes}
        open_jobs_df = table.read([_OPEN]).filter(is_in_values("job_id", job_ids))
        are_all_open = open_jobs_df.count() == len(job_ids)
        _commit_outcomes(table, [_OPEN] if are_all_open else [_OPEN, _CLOSED], outcomes)

    @retrying
    def finish(self, outcomes: Collection[Outcome]) -> list[Outcome]:
        """Record and return the outcomes of jobs that this worker still owns."""
        table = self._open()
        owned_ids = {
            job.job_id for job in table.read([_OPEN]).filter(self._is_held()).collect()
        }
        if accepted := [outcome for outcome in outcomes if outcome.job_id in owned_ids]:
            _commit_outcomes(table, [_OPEN], accepted)
        return accepted

    @contextmanager
    def holding_claims(self) -> Iterator[None]:
        """Send heartbeats so this worker's jobs don't appear stalled, and requeue them on error."""
        stop_event = threading.Event()

        def send_heartbeats() -> None:
            while not stop_event.wait(HEARTBEAT_SECONDS):
                self._try_moving_held(RUNNING)

        heartbeat_thread = threading.Thread(target=send_heartbeats, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        except Exception:
            self._try_moving_held(EXTRACTED)
            raise
        finally:
            stop_event.set()
            heartbeat_thread.join()

    @retrying
    def claim(
        self,
        limit: int = JOBS_PER_CLAIM,
        statuses: Sequence[str] = (EXTRACTED,),
        job_id: str | None = None,
    ) -> list[Claim]:
        """Mark up to ``limit`` of the oldest pending jobs RUNNING and return them, oldest first.

        ``statuses`` lists the unfinished statuses that count as pending, and ``job_id`` restricts
        the claim to one job. If two workers select the same jobs, one commits and the other retries.
        """
        table = self._open()
        pending_df = table.read([_OPEN]).filter(F.col("status").isin(*statuses))
        if job_id is not None:
            pending_df = pending_df.filter(F.col("job_id") == job_id)
        oldest_df = pending_df.orderBy(F.asc_nulls_last("created_at"), "job_id").limit(
            limit
        )
        claims = [Claim(*row) for row in oldest_df.select(*Claim._fields).collect()]
        if claims:
            is_claimed = is_in_values("job_id", [claim.job_id for claim in claims])
            _update_status(table, is_claimed, RUNNING, self._worker)
        return claims

    @retrying
    def requeue_stalled(
        self, seconds: int = STUCK_AFTER, now: Column | None = None
    ) -> None:
        """Requeue RUNNING jobs that have had no heartbeat for more than ``seconds``.

        A live worker sends a heartbeat every three minutes, however long its batch takes.
        """
        is_timed_out = is_stale(F.current_timestamp() if now is None else now, seconds)
        _update_status(
            self._open(), (F.col("status") == RUNNING) & is_timed_out, EXTRACTED
        )

    @retrying
    def apply_events(self, events_df: DataFrame) -> None:
        """Merge external insert and update events. Replaying events is idempotent."""
        table = self._open()
        merged_table = table.overwrite(
            _with_phase(merge_events(table.read(), events_df))
        ).commit()
        rejected_df = rejected_inserts(merged_table.read(), events_df)
        self._open_rejected().upsert(rejected_df, ["event_seq"]).commit()

    def rejected_inserts(self) -> DataFrame:
        """Return the insert events rejected because the job already existed."""
        return self._open_rejected().read()

    def _is_held(self) -> Column:
        return (F.col("status") == RUNNING) & (F.col(_WORKER_COLUMN) == self._worker)

    def _try_moving_held(self, status: str) -> None:
        """Try to set the status of this worker's jobs. On failure, leave them to time out."""
        try:
            retrying(
                lambda: _update_status(
                    self._open(), self._is_held(), status, self._worker
                )
            )()
        except Exception:
            logger.exception("Could not update the claimed jobs in %s", self.root)

    def _open(self, version: int | None = None) -> VersionedTable:
        table = VersionedTable.open(
            self.spark, f"{self.root}/jobs", _PHASE, version=version
        )
        # Use the full schema so that columns missing at creation are read as null.
        return replace(table, schema=self._schema)

    def _open_rejected(self) -> VersionedTable:
        root = f"{self.root}/rejected_inserts"
        return VersionedTable.open(self.spark, root, schema=TABLES["job_events"])


def _with_phase(jobs_df: DataFrame) -> DataFrame:
    is_open = F.col("status").isin(*UNFINISHED_STATUSES)
    return jobs_df.withColumn(_PHASE, F.when(is_open, _OPEN).otherwise(_CLOSED))


def _update_status(
    table: VersionedTable, condition: Column, status: str, worker: str | None = None
) -> None:
    """Update open jobs matching ``condition`` and commit. ``status`` must be an unfinished status."""
    updates = {
        "status": F.lit(status),
        "updated_at": F.current_timestamp(),
        _WORKER_COLUMN: F.lit(worker),
    }
    table.replace_partitions(
        [_OPEN], update_where(table.read([_OPEN]), condition, **updates)
    ).commit()


def _commit_outcomes(
    table: VersionedTable, phases: Sequence[str], outcomes: Collection[Outcome]
) -> None:
    schema = ", ".join(f"{name} string" for name in Outcome._fields)
    latest_outcomes = {outcome.job_id: outcome._asdict() for outcome in outcomes}
    updates_df = create_literal_df(table.spark, latest_outcomes.values(), schema)
    updates_df = updates_df.select("job_id", F.struct("*").alias("new"))
    update_col = F.col("new")
    jobs_df = update_where(
        table.read(phases).join(updates_df, "job_id", "left"),
        update_col.isNotNull(),
        status=update_col.status,
        processed_path=F.coalesce(update_col.processed_path, "processed_path"),
        error_message=update_col.error_message,
        updated_at=F.current_timestamp(),
    )
    table.replace_partitions(
        phases, _with_phase(jobs_df.drop("new"))
    ).compacted().commit()
