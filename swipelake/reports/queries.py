"""Run the standard reports over all transactions in a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.domain import FAILED
from swipelake.operators.joins import join_lookup
from swipelake.reports import bundle, comparison, controls, standard
from swipelake.session import run_folder, stage
from swipelake.sources.dataset import read_table, read_transactions


def high_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return declined travel and dining transactions over 50,000 rupees."""
    return standard.high_risk_transactions(read_transactions(spark, data_dir))


def merchant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, average ticket size and approval rate per merchant and category."""
    return standard.merchant_performance(read_transactions(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers as Premium, Regular or Low-Value by approved spend per card company."""
    return standard.customer_segments(read_transactions(spark, data_dir))


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card and date with four or more declines."""
    return standard.fraud_alerts(read_transactions(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category and city, including pending transactions."""
    return standard.category_revenue(read_transactions(spark, data_dir))


def reversal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reversed amounts and a risk score per customer and card company."""
    return standard.reversal_impact(read_transactions(spark, data_dir))


def bill_cycle_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing cycles in which a customer made more than 50 transactions."""
    return standard.bill_cycle_anomaly(read_transactions(spark, data_dir))


def payment_method_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed volume and success rate per payment method."""
    return standard.payment_method_efficiency(read_transactions(spark, data_dir))


def geographic_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a risk score per city based on the count and amount of declined transactions."""
    return standard.geographic_risk(read_transactions(spark, data_dir))


def card_company_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved amount, declined amount and approval rate per card company."""
    return standard.card_company_performance(read_transactions(spark, data_dir))


def report_bundle(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish all ten reports as one bundle and return its manifest."""
    root = root or run_folder(spark, "bundles")
    bundle_path = bundle.publish_bundle(read_transactions(spark, data_dir), root)
    return bundle.read_manifest(spark, bundle_path)


def report_control_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish a bundle and reconcile its stored sheets with the source transactions."""
    root = root or run_folder(spark, "bundles")
    txns = read_transactions(spark, data_dir)
    return controls.control_totals(txns, bundle.publish_bundle(txns, root))


def failed_job_report_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each report that rolling back the failed jobs would change or remove."""
    txns = read_transactions(spark, data_dir)
    failed_jobs_df = read_table(spark, data_dir, "job_ledger").filter(
        F.col("status") == FAILED
    )
    flagged_df = stage(
        join_lookup(txns, failed_jobs_df.select("job_id", "status"), ["job_id"])
    )
    return comparison.impact_of_removal(flagged_df, F.isnotnull("status"))
