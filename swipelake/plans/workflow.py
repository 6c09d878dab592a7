"""End-to-end workflow for one delivery: generate raw files, claim the job, load, write sheets."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from swipelake.domain import EXTRACTED
from swipelake.ledger.store import JobLedger, Outcome
from swipelake.plans.extraction import (
    DEFAULT_FEED,
    ROWS_PER_JOB,
    register_delivery,
    write_delivery,
)
from swipelake.plans.job_sources import LandingSource, files_at_raw_paths
from swipelake.plans.reporting import get_job_outcome
from swipelake.reports.job_sheets import publish_job_sheets
from swipelake.session import short_lived_stages
from swipelake.sources.literals import create_literal_df
from swipelake.sources.schema import FieldSpec
from swipelake.sources.versioned import VersionedTable, retrying

logger = logging.getLogger(__name__)

T = TypeVar("T")

MAX_ATTEMPTS = 3

_STAGE_LOG_SCHEMA = (
    "job_id string, stage string, attempt int, seconds double, error_message string"
)


def run_workflow(
    ledger: JobLedger,
    raw_root: str,
    output_root: str,
    schema: str | Sequence[FieldSpec],
    lookups: Mapping[str, str] | DataFrame,
    row_count: int = ROWS_PER_JOB,
    seed: int | None = None,
    year: int | None = None,
    job_name: str = DEFAULT_FEED,
    attempts: int = MAX_ATTEMPTS,
) -> Outcome:
    """Extract one delivery as ``extract`` does, and write its sheets under ``output_root``.

    Stages run sequentially, and each is tried up to ``attempts`` times without rerunning earlier
    stages. If all attempts fail, the job is marked FAILED and the error is re-raised.
    """
    if attempts < 1:
        raise ValueError("Every stage needs at least one attempt.")
    spark = ledger.spark
    job_id = register_delivery(ledger, raw_root, job_name).job_id
    log = []

    def run_stage(stage: str, stage_fn: Callable[[], T], attempt: int = 1) -> T:
        entry = {"job_id": job_id, "stage": stage, "attempt": attempt}
        start_time = time.monotonic()
        try:
            return stage_fn()
        except Exception as error:
            failure = Outcome.failure(job_id, error)
            entry["error_message"] = failure.error_message
            if attempt == attempts:
                ledger.record([failure])
                raise
            logger.exception(
                "Stage %s of job %s failed, and is tried again", stage, job_id
            )
        finally:
            log.append(entry | {"seconds": time.monotonic() - start_time})
        return run_stage(stage, stage_fn, attempt + 1)

    generator_args = (schema, lookups, row_count, seed, year)
    source = LandingSource(spark, files_at_raw_paths(spark), output_root)
    try:
        run_stage(
            "extraction",
            partial(write_delivery, spark, raw_root, job_id, *generator_args),
        )
        ledger.record([Outcome(job_id, EXTRACTED)])
        if not (claims := ledger.claim(job_id=job_id)):
            raise RuntimeError(f"Another worker has claimed job {job_id}.")
        with ledger.holding_claims(), short_lived_stages(spark):
            txns_df = run_stage("loading", partial(source, claims))
            write_sheets = partial(
                publish_job_sheets, txns_df, [job_id], f"{output_root}/sheets"
            )
            outcome = get_job_outcome(claims[0], run_stage("sheets", write_sheets))
        ledger.finish([outcome])
        return outcome
    finally:
        _log_attempts(spark, output_root, log)


def stage_log(spark: SparkSession, output_root: str) -> VersionedTable:
    """Open the table that logs each workflow stage attempt with its duration and any error."""
    return VersionedTable.open(
        spark, f"{output_root}/stage_log", schema=_STAGE_LOG_SCHEMA
    )


@retrying
def _log_attempts(
    spark: SparkSession, output_root: str, log: Sequence[Mapping]
) -> None:
    stage_log(spark, output_root).append(
        create_literal_df(spark, log, _STAGE_LOG_SCHEMA)
    ).compacted().commit()
