"""Queries that train models on the earlier part of a dataset and apply them to the rest.

Persisted models are saved to ``root``, which must be new and defaults to a shared-folder path.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.domain import APPROVED, DECLINED
from swipelake.fraud.verdicts import get_reviewed_card_days
from swipelake.functions.conditions import has_status
from swipelake.functions.periods import txn_date
from swipelake.models import (
    anomalies,
    categories,
    clusters,
    declines,
    forecast,
    fraud_days,
)
from swipelake.session import checkpoint, run_folder
from swipelake.sources.dataset import read_table, read_transactions

# The first day held out from training.
HOLDOUT_START = date(2025, 10, 1)


def decline_probability_model(
    spark: SparkSession,
    data_dir: str,
    holdout_start: date = HOLDOUT_START,
    root: str | None = None,
) -> DataFrame:
    """Train and save the decline model, then score approved and declined holdout payments."""
    txns = read_transactions(spark, data_dir)
    history = txns.filter(txn_date() < holdout_start)
    model = declines.train(history, root or run_folder(spark, "decline-model"))
    holdout = txns.filter(
        has_status(APPROVED, DECLINED) & (txn_date() >= holdout_start)
    )
    return declines.score(model, holdout).select(
        "job_id",
        "card_number",
        "merch_name",
        F.col("txn_datetime").alias("txn_time"),
        F.col("txn_amount").alias("amount"),
        has_status(DECLINED).alias("declined"),
        "decline_probability",
    )


def fraud_day_classifier(
    spark: SparkSession,
    data_dir: str,
    holdout_start: date = HOLDOUT_START,
    root: str | None = None,
) -> DataFrame:
    """Train the fraud classifier on earlier verdicts, then score reviewed holdout card-days."""
    reviewed = get_reviewed_card_days(read_table(spark, data_dir, "fraud_reviews"))
    features = checkpoint(
        fraud_days.add_features(reviewed, read_transactions(spark, data_dir))
    )
    is_holdout = F.col("txn_date") >= holdout_start
    model = fraud_days.train(
        features.filter(~is_holdout), root or run_folder(spark, "fraud-model")
    )
    return fraud_days.score(model, features.filter(is_holdout))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by their purchase categories."""
    profiles = clusters.build_category_profiles(read_transactions(spark, data_dir))
    return clusters.cluster_customers(profiles)


def category_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    train_start: date = date(2025, 1, 1),
    forecast_start: date = date(2025, 12, 1),
    horizon_days: int = 31,
) -> DataFrame:
    """Return forecast and actual daily revenue per category, for one month by default."""
    txns = read_transactions(spark, data_dir)
    return forecast.forecast_revenue(txns, train_start, forecast_start, horizon_days)


def merchant_category_imputation(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict the merchant category for every row outside the training set."""
    txns = read_transactions(spark, data_dir)
    is_train = categories.has_valid_category() & (txn_date() < holdout_start)
    model = categories.train(txns.filter(is_train))
    return categories.predict(model, txns.filter(~is_train.eqNullSafe(True))).select(
        "job_id",
        "card_number",
        F.col("txn_datetime").alias("txn_time"),
        "merch_name",
        "merch_cat",
        "predicted_cat",
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction by how far it deviates from its card's typical behaviour."""
    columns = (
        "job_id",
        "card_number",
        "txn_datetime",
        "merch_name",
        "city",
        "txn_amount",
    )
    return anomalies.compute_anomaly_scores(
        read_transactions(spark, data_dir).select(*columns)
    )
