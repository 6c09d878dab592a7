"""Fraud analyses over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.fraud import network, patterns, triage, verdicts
from swipelake.sources.dataset import read_table, read_transactions


def fraud_alert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions for each card-day with a fraud alert."""
    return patterns.get_alerted_transactions(read_transactions(spark, data_dir))


def rolling_decline_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect four or more declines on a card in any 24-hour window, including across midnight."""
    return patterns.decline_velocity(read_transactions(spark, data_dir))


def approval_after_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approvals that follow four or more consecutive declines within an hour."""
    return patterns.approvals_after_declines(read_transactions(spark, data_dir))


def city_hop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive uses of a card in different cities within 30 minutes."""
    return patterns.city_hops(read_transactions(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges at most five minutes apart."""
    return patterns.find_double_charges(read_transactions(spark, data_dir))


def split_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day purchases that exceed the high-risk threshold in total but not individually."""
    return patterns.split_payments(read_transactions(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to its original approval in the preceding 30 days, if any."""
    return patterns.match_reversals(read_transactions(spark, data_dir))


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily decline alert against analyst verdicts at thresholds 0 to 10."""
    return verdicts.backtest_thresholds(
        *_read_transactions_and_reviews(spark, data_dir)
    )


def fraud_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the alert rules, individually and combined, against analyst verdicts."""
    return triage.build_rule_scorecard(*_read_transactions_and_reviews(spark, data_dir))


def fraud_case_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank alerted card-days awaiting a verdict by the fraud rate of similar reviewed cases."""
    return triage.build_case_queue(*_read_transactions_and_reviews(spark, data_dir))


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where defrauded cards were used in the 30 days before their first fraud."""
    return verdicts.find_common_points_of_purchase(
        *_read_transactions_and_reviews(spark, data_dir)
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by shared cards and accounts to identify households and fraud rings."""
    return network.find_linked_groups(read_transactions(spark, data_dir))


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each connected customer's hop count to the nearest user of a defrauded card."""
    return network.compute_distance_to_fraud(
        *_read_transactions_and_reviews(spark, data_dir)
    )


def merchant_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each merchant's risk by its graph proximity to defrauded cards."""
    return network.score_merchant_risk(*_read_transactions_and_reviews(spark, data_dir))


def _read_transactions_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_transactions(spark, data_dir), read_table(
        spark, data_dir, "fraud_reviews"
    )
