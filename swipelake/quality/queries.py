"""Data quality queries over a dataset.

Queries that persist results write to ``root``, which defaults to a new directory under the shared
directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.operators.sampling import stratified_sample
from swipelake.quality import codes, deliveries, profiles, recovery, rules
from swipelake.quality.merchant_names import resolve_merchant_names
from swipelake.session import run_folder
from swipelake.sources.dataset import read_table, read_transactions
from swipelake.sources.lookups import read_lookup_tables
from swipelake.sources.schema import specs_from_table
from swipelake.sources.versioned import publish


def schema_rule_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return per-column counts of length, scale and format violations."""
    specs = specs_from_table(read_table(spark, data_dir, "field_specs"))
    metrics_df = rules.rule_metrics(read_table(spark, data_dir, "card_txns"), specs)
    return publish(metrics_df, root or run_folder(spark, "rule-metrics")).read()


def validate_and_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split transactions into valid and quarantine tables, and return the quarantined rows."""
    specs = specs_from_table(read_table(spark, data_dir, "field_specs"))
    raw_df = read_table(spark, data_dir, "card_txns")
    return rules.validate(
        raw_df, specs, root or run_folder(spark, "validated")
    ).quarantine.read()


def quarantine_recovery(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Normalize and revalidate rejected rows, write the results and return counts by reason."""
    specs = specs_from_table(read_table(spark, data_dir, "field_specs"))
    rejected_df = rules.rejected_rows(read_table(spark, data_dir, "card_txns"), specs)
    result = recovery.recover(
        rejected_df, specs, root or run_folder(spark, "recovered")
    )
    return recovery.recovery_summary(result)


def job_quality_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return each job's invalid row counts and whether 90% of its rows are clean."""
    raw_df = read_table(spark, data_dir, "card_txns")
    return deliveries.store_job_metrics(
        raw_df, root or run_folder(spark, "job-metrics")
    ).read()


def unknown_lookup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persons, cards, card companies and merchants missing from the lookup lists."""
    return profiles.unknown_values(
        read_table(spark, data_dir, "card_txns"), read_lookup_tables(spark, data_dir)
    )


def coded_value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid category, method, type, status, cycle and currency codes with corrections."""
    return codes.find_invalid_codes(read_table(spark, data_dir, "card_txns"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw string values of each transaction column."""
    return profiles.column_profile(read_table(spark, data_dir, "card_txns"))


def bill_cycle_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stated billing cycles against the transaction dates."""
    return profiles.bill_cycle_consistency(read_transactions(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the delay between a transaction and its delivery."""
    return deliveries.late_arrival_profile(
        read_transactions(spark, data_dir), read_table(spark, data_dir, "job_ledger")
    )


def job_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each job's distribution drift in category, method, card company and status."""
    return deliveries.distribution_drift(read_table(spark, data_dir, "card_txns"))


def merchant_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merchant name in the transactions against the merchant lookup list."""
    merchants_df = read_lookup_tables(spark, data_dir).filter(
        F.col("list_name") == "merchant"
    )
    raw_df = read_table(spark, data_dir, "card_txns")
    return resolve_merchant_names(raw_df, merchants_df.select("list_value"))


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a 1% stratified audit sample of raw rows, covering every card company and status."""
    raw_df = read_table(spark, data_dir, "card_txns")
    return stratified_sample(
        raw_df, ["card_company", "txn_status"], one_in=100, seed=seed
    )
