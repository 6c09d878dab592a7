"""Query entry points for ledger operations and monitoring over a dataset.

The dataset is read-only. Queries that modify the ledger use the one at ``root``, initialised as a
copy of the dataset's ledger. If ``root`` is omitted, a new subfolder of the shared folder is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.domain import RUNNING
from swipelake.ledger import monitoring
from swipelake.ledger.store import JobLedger
from swipelake.session import run_folder
from swipelake.sources.dataset import read_table
from swipelake.sources.literals import create_literal_df


def ledger_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge all pending inserts and updates into the ledger and return the result."""
    ledger = _create_ledger(spark, data_dir, root)
    ledger.apply_events(read_table(spark, data_dir, "job_events"))
    return ledger.jobs()


def ledger_claim(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Claim the five longest-waiting extracted jobs and return their new state."""
    ledger = _create_ledger(spark, data_dir, root)
    claim_rows = (
        {"job_id": claim.job_id, "claim_order": position}
        for position, claim in enumerate(ledger.claim(), start=1)
    )
    claims = create_literal_df(spark, claim_rows, "job_id string, claim_order int")
    claimed_jobs = ledger.jobs().join(claims, "job_id")
    return claimed_jobs.select("job_id", "raw_path", "claim_order", "status")


def ledger_requeue_stalled(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Requeue running jobs stalled as of the latest ledger update; return all that were running."""
    ledger = _create_ledger(spark, data_dir, root)
    initial_jobs = ledger.jobs()
    ledger.requeue_stalled(now=initial_jobs.agg(F.max("updated_at")).scalar())
    running_jobs = initial_jobs.filter(F.col("status") == RUNNING)
    last_updates = running_jobs.select(
        "job_id", F.col("updated_at").alias("last_heard_at")
    )
    return last_updates.join(ledger.jobs().select("job_id", "status"), "job_id")


def ledger_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's status history with validity intervals."""
    return monitoring.build_status_history(read_table(spark, data_dir, "job_events"))


def ledger_transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legal and illegal status transitions in the pending events."""
    return monitoring.audit_transitions(
        read_table(spark, data_dir, "job_ledger"),
        read_table(spark, data_dir, "job_events"),
    )


def job_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily median, p95 and maximum duration per stage against a five-minute target."""
    return monitoring.compute_stage_durations(read_table(spark, data_dir, "job_events"))


def ledger_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise job outcomes per day and feed."""
    return monitoring.compute_daily_health(read_table(spark, data_dir, "job_ledger"))


def ledger_data_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the data, flagging unregistered jobs and mismatches."""
    return monitoring.reconcile_job_data(
        read_table(spark, data_dir, "job_ledger"),
        read_table(spark, data_dir, "card_txns"),
    )


def _create_ledger(spark: SparkSession, data_dir: str, root: str | None) -> JobLedger:
    jobs = read_table(spark, data_dir, "job_ledger")
    return JobLedger.create(root or run_folder(spark, "ledger"), jobs, exist_ok=True)
