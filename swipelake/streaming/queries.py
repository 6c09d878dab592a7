"""Run the streaming jobs on a dataset's tables until all available input is processed.

Each job stores its table and checkpoint under ``root``. Rerunning with the same root processes
only new files. If ``root`` is omitted, a new directory under the shared directory is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.domain import DECLINED
from swipelake.functions.conditions import has_status
from swipelake.functions.money import total
from swipelake.functions.periods import txn_date
from swipelake.session import run_folder
from swipelake.sources.dataset import read_table, stream_table, cast_transaction_types
from swipelake.streaming import alerts, bursts, ingestion


def stream_fraud_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return live alerts for card-days with four or more declines."""
    root = root or run_folder(spark, "live-alerts")
    job = alerts.live_fraud_alerts(_read_transaction_stream(spark, data_dir), root)
    return job.catch_up().drop("txn_month")


def stream_fraud_alerts_closed_days(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return final alerts for the days that the watermark has passed."""
    root = root or run_folder(spark, "final-alerts")
    return alerts.final_fraud_alerts(
        _read_transaction_stream(spark, data_dir), root
    ).catch_up()


def stream_high_risk_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return an alert per high-risk transaction, flagging cards with previously confirmed fraud."""
    job = alerts.high_risk_alerts(
        _read_transaction_stream(spark, data_dir),
        lambda: read_table(spark, data_dir, "fraud_reviews"),
        root or run_folder(spark, "high-risk-alerts"),
    )
    return job.catch_up()


def stream_city_risk_ranking(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the latest published ranking of cities by risk score."""
    root = root or run_folder(spark, "ranking")
    return alerts.city_risk_ranking(
        _read_transaction_stream(spark, data_dir), root
    ).catch_up()


def stream_decline_bursts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return sessions of four or more declines per card with no gap longer than 30 minutes."""
    root = root or run_folder(spark, "bursts")
    return bursts.decline_bursts(
        _read_transaction_stream(spark, data_dir), root
    ).catch_up()


def stream_ledger_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the latest state of each job from the ledger event stream."""
    events_df = stream_table(spark, data_dir, "job_events")
    return ingestion.job_states(
        events_df, root or run_folder(spark, "job-states")
    ).catch_up()


def stream_deduplicate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the transaction stream and return daily totals."""
    raw_df = stream_table(spark, data_dir, "card_txns")
    deduplicated_df = ingestion.first_copies(
        raw_df, root or run_folder(spark, "first-copies")
    ).catch_up()
    return deduplicated_df.groupBy(txn_date()).agg(
        F.count("*").alias("txn_count"),
        F.count_if(has_status(DECLINED)).alias("decline_count"),
        total().alias("total_amount"),
    )


def _read_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_transaction_types(stream_table(spark, data_dir, "card_txns"))
