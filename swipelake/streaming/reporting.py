"""Streaming report job triggered by file arrivals instead of ledger claims."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.ledger.store import Claim
from swipelake.plans.job_sources import LandingSource, files_at_raw_paths
from swipelake.plans.reporting import JOBS_PER_BATCH
from swipelake.reports.job_bundles import publish_job_bundles, read_job_manifests
from swipelake.session import short_lived_stages
from swipelake.sources.landing import folder_job_ids
from swipelake.sources.lines import parent_folder, stream_job_files
from swipelake.streaming.sinks import StreamJob, for_each_batch


def report_on_arrivals(
    spark: SparkSession, raw_root: str, root: str, files_per_batch: int = JOBS_PER_BATCH
) -> StreamJob:
    """Maintain a report bundle per job under ``<root>/bundles``, with the manifests as the result.

    A job's files may span several batches. Each batch reprocesses the whole job directory, so
    replays are idempotent. Invalid files are quarantined without failing the stream.
    """
    bundle_root = f"{root}/bundles"
    source = LandingSource(spark, files_at_raw_paths(spark), root)

    def publish_reports(batch_df: DataFrame) -> None:
        # Safe to collect: bounded by the number of files in the batch.
        jobs = [Claim(*row) for row in batch_df.distinct().collect()]
        with short_lived_stages(spark):
            publish_job_bundles(source(jobs), [job.job_id for job in jobs], bundle_root)

    paths_df = stream_job_files(spark, raw_root, files_per_batch)
    jobs_df = paths_df.select(F.explode(folder_job_ids()), parent_folder())
    return for_each_batch(
        jobs_df, root, publish_reports, partial(read_job_manifests, spark, bundle_root)
    )
