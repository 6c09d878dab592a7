"""Report job: claim pending jobs, publish their reports and record the outcomes.

Jobs are claimed in batches, and each report is computed once per batch with the job ID as an extra
key. The number of Spark jobs therefore does not grow with the number of deliveries, and a batch
of small deliveries uses the cluster as efficiently as one large delivery.
"""

import logging
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from swipelake.domain import EXTRACTED, FAILED, RUNNING, TRANSFORMED
from swipelake.ledger.store import Claim, JobLedger, Outcome
from swipelake.plans.job_sources import JobSource, LandingSource, files_at_raw_paths
from swipelake.reports.job_bundles import publish_job_bundles
from swipelake.reports.job_sheets import publish_job_sheets
from swipelake.session import configure_session, shared_folder, short_lived_stages
from swipelake.sources import files

logger = logging.getLogger(__name__)

JOBS_PER_BATCH = 2_000

# Spark, Hadoop and Java error messages that indicate an infrastructure failure, not bad data.
_OUTAGE_PATTERN = re.compile(
    "ConnectException|SocketTimeoutException|UnknownHostException|NoRouteToHostException"
    "|SafeModeException|StandbyException|QuotaExceededException|No space left on device"
    "|FetchFailedException|SparkContext was shut down"
)

Publisher = Callable[[Sequence[Claim]], Mapping[str, str]]


def report_on_waiting_jobs(
    ledger: JobLedger,
    source: JobSource,
    output_root: str,
    take_over: bool = False,
    jobs_per_wave: int = JOBS_PER_BATCH,
    as_csv: bool = False,
) -> Counter[str]:
    """Process pending jobs until none remain and return job counts by final status.

    Each job produces a Parquet bundle or, with ``as_csv``, ten CSV sheets. Multiple workers may
    share a ledger. ``take_over`` reprocesses jobs left in RUNNING and is meant for restarts when no
    other worker is active. On a cluster or storage failure, the batch is requeued and the error is
    raised. A job is marked FAILED only if it fails while others can succeed.
    """
    write_reports = publish_job_sheets if as_csv else publish_job_bundles

    def publish(claims: Sequence[Claim]) -> Mapping[str, str]:
        with short_lived_stages(ledger.spark):
            return write_reports(
                source(claims), [claim.job_id for claim in claims], output_root
            )

    configure_session(ledger.spark)
    # Fail fast so that a misconfigured worker does not fail every job it claims.
    for folder in (shared_folder(ledger.spark), output_root):
        files.check_writable(ledger.spark, folder)
    claimable_statuses = (EXTRACTED, RUNNING) if take_over else (EXTRACTED,)
    status_counts = Counter()
    while claims := ledger.claim(jobs_per_wave, claimable_statuses):
        with ledger.holding_claims():
            outcomes = _process_batch(claims, publish)
        status_counts.update(outcome.status for outcome in ledger.finish(outcomes))
        logger.info("Jobs ended so far: %s", dict(status_counts))
    return status_counts


def report_on_raw_files(
    ledger: JobLedger,
    output_root: str,
    raw_root: str | None = None,
    take_over: bool = False,
    jobs_per_wave: int = JOBS_PER_BATCH,
    as_csv: bool = False,
) -> Counter[str]:
    """Run the report job on CSV deliveries, reading each from the ``raw_path`` in its ledger row.

    Jobs without a ``raw_path`` fall back to their folder under ``raw_root``. Writes ``quarantine``,
    ``intake`` and ``bundles`` (or ``sheets`` with ``as_csv``) under ``output_root``.
    """
    source = LandingSource(
        ledger.spark, files_at_raw_paths(ledger.spark, raw_root), output_root
    )
    reports_root = f"{output_root}/{'sheets' if as_csv else 'bundles'}"
    return report_on_waiting_jobs(
        ledger, source, reports_root, take_over, jobs_per_wave, as_csv
    )


def get_job_outcome(claim: Claim, output_paths: Mapping[str, str]) -> Outcome:
    """Return a TRANSFORMED outcome if the job has an output path, otherwise FAILED (no rows)."""
    if claim.job_id in output_paths:
        return Outcome(
            claim.job_id, TRANSFORMED, processed_path=output_paths[claim.job_id]
        )
    return Outcome(
        claim.job_id, FAILED, error_message="The job has no rows to report on."
    )


def _process_batch(claims: Sequence[Claim], publish: Publisher) -> list[Outcome]:
    """Publish reports for a batch, bisecting it on data errors to isolate the failing jobs."""
    try:
        output_paths = publish(claims)
    except Exception as error:
        if isinstance(error, OSError) or _OUTAGE_PATTERN.search(str(error)):
            raise
        # An empty batch runs the same steps without data, so it raises if the pipeline is broken.
        publish([])
        if len(claims) == 1:
            logger.exception("Job %s failed", claims[0].job_id)
            return [Outcome.failure(claims[0].job_id, error)]
    else:
        return [get_job_outcome(claim, output_paths) for claim in claims]
    midpoint = len(claims) // 2
    return _process_batch(claims[:midpoint], publish) + _process_batch(
        claims[midpoint:], publish
    )
