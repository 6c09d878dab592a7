"""Extraction job: generate one delivery, write it as CSV and publish it in the ledger."""

import logging
import time
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from swipelake.domain import EXTRACTED
from swipelake.ledger.store import JobLedger, Outcome
from swipelake.session import configure_session
from swipelake.sources.generator import generate_transactions
from swipelake.sources.job_folders import job_folder, write_job
from swipelake.sources.lookups import read_lookup_files
from swipelake.sources.schema import FieldSpec, specs_from_json

logger = logging.getLogger(__name__)

ROWS_PER_JOB = 1_000_000
DEFAULT_FEED = "credit_card"


class Delivery(NamedTuple):
    """A job ID and the path to its raw files."""

    job_id: str
    raw_path: str


def extract(
    ledger: JobLedger,
    raw_root: str,
    schema: str | Sequence[FieldSpec],
    lookups: Mapping[str, str] | DataFrame,
    row_count: int = ROWS_PER_JOB,
    seed: int | None = None,
    year: int | None = None,
    job_name: str = DEFAULT_FEED,
) -> Delivery:
    """Run one extraction job.

    ``schema`` is a JSON file path or a sequence of field specs. ``lookups`` maps list names to text
    files, or is a DataFrame of lookup values. By default, the seed is derived from the job ID and
    the year is the current year.

    The job is marked CREATED before any work starts and EXTRACTED only after its files are fully
    written. On any error, it is marked FAILED with the error message and the error is re-raised.
    """
    start_time = time.monotonic()
    delivery = register_delivery(ledger, raw_root, job_name)
    job_id = delivery.job_id
    try:
        write_delivery(
            ledger.spark, raw_root, job_id, schema, lookups, row_count, seed, year
        )
    except Exception as error:
        ledger.record([Outcome.failure(job_id, error)])
        raise
    ledger.record([Outcome(job_id, EXTRACTED)])
    logger.info(
        "Job %s delivered %d rows in %.1f s",
        job_id,
        row_count,
        time.monotonic() - start_time,
    )
    return delivery


def register_delivery(
    ledger: JobLedger, raw_root: str, job_name: str = DEFAULT_FEED
) -> Delivery:
    """Register a new job in the ledger with status CREATED."""
    configure_session(ledger.spark)
    job_id = uuid.uuid4().hex
    delivery = Delivery(job_id, job_folder(raw_root, job_id))
    ledger.register(job_id, job_name, delivery.raw_path)
    return delivery


def write_delivery(
    spark: SparkSession,
    raw_root: str,
    job_id: str,
    schema: str | Sequence[FieldSpec],
    lookups: Mapping[str, str] | DataFrame,
    row_count: int,
    seed: int | None = None,
    year: int | None = None,
) -> None:
    """Generate transactions and write them to the job's folder. See ``extract`` for arguments."""
    txns_df = generate_transactions(
        (
            lookups
            if isinstance(lookups, DataFrame)
            else read_lookup_files(spark, lookups)
        ),
        specs_from_json(spark, schema) if isinstance(schema, str) else schema,
        row_count,
        seed=int(job_id, 16) if seed is None else seed,
        year=year or datetime.now(UTC).year,
    )
    write_job(txns_df, raw_root, job_id)
