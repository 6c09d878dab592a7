"""Card-day fraud classifier trained on analyst verdicts."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipelake.domain import DECLINED
from swipelake.fraud.verdicts import CARD_DAY_KEY
from swipelake.functions.conditions import has_status, present
from swipelake.functions.periods import txn_date
from swipelake.models.features import (
    log_amount,
    positive_probability,
    save_and_reload,
    add_smoothing_examples,
)
from swipelake.operators.joins import Lookup

# Fraudsters test a card with amounts below this many rupees before making larger purchases.
_CARD_TESTING_THRESHOLD = 100

FEATURES = (
    "activity",
    "declines",
    "decline_share",
    "night_share",
    "probe_share",
    "cities",
    "largest",
    "amount_range",
    "pace",
    "usual_activity",
    "activity_surge",
    "amount_surge",
)


def add_features(card_days: DataFrame, txns: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to each card-day, using only transactions up to the end of that day.

    History is aggregated to one row per day, so window partitions are small even for busy cards.
    """
    cards = Lookup(card_days.select("card_number").distinct(), ["card_number"])
    if cards.fits_broadcast:
        # A broadcast semi join filters out all other cards during the scan.
        txns = cards.join(txns, "left_semi")
    epoch_seconds = F.unix_seconds("txn_datetime")
    daily_stats = (
        txns.filter(present("card_number", "txn_datetime"))
        .groupBy("card_number", txn_date())
        .agg(
            F.count("*").alias("rows"),
            F.count_if(has_status(DECLINED)).alias("declined"),
            F.count_if(F.hour("txn_datetime") < 6).alias("at_night"),
            F.count_if(F.col("txn_amount") < _CARD_TESTING_THRESHOLD).alias("probes"),
            F.count_distinct("city").alias("places"),
            F.max(log_amount()).alias("high"),
            F.min(log_amount()).alias("low"),
            (F.max(epoch_seconds) - F.min(epoch_seconds)).alias("seconds"),
        )
    )
    card_window = Window.partitionBy("card_number").orderBy("txn_date")

    def historical_avg(value: Column) -> Column:
        return F.avg(value).over(card_window.rowsBetween(Window.unboundedPreceding, -1))

    txn_count = F.col("rows")
    max_log_amount = F.col("high")
    features = daily_stats.withColumns(
        {
            "activity": F.log1p(txn_count),
            "declines": F.log1p("declined"),
            "decline_share": F.col("declined") / txn_count,
            "night_share": F.col("at_night") / txn_count,
            "probe_share": F.col("probes") / txn_count,
            "cities": F.log1p("places"),
            "largest": max_log_amount,
            "amount_range": max_log_amount - F.col("low"),
            "pace": F.log1p(3600 * (txn_count - 1) / (F.col("seconds") + 600)),
            "usual_activity": historical_avg(F.log1p(txn_count)),
            "activity_surge": F.log1p(txn_count) - historical_avg(F.log1p(txn_count)),
            "amount_surge": max_log_amount - historical_avg(max_log_amount),
        }
    )
    return card_days.join(
        features.select(*CARD_DAY_KEY, *FEATURES), CARD_DAY_KEY, "left"
    )


def train(card_days: DataFrame, path: str) -> PipelineModel:
    """Fit a logistic regression to card-day features and ``is_fraud``, and save it to ``path``."""
    labelled = card_days.select(
        F.col("is_fraud").cast("double").alias("label"), *FEATURES
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-5)
    examples = add_smoothing_examples(labelled, [0, 1]).fillna(0.0, FEATURES)
    return save_and_reload(Pipeline(stages=[assembler, regression]).fit(examples), path)


def score(model: PipelineModel, card_days: DataFrame) -> DataFrame:
    """Score card-days, replacing their feature columns with ``fraud_probability``."""
    passthrough_cols = [name for name in card_days.columns if name not in FEATURES]
    scored = model.transform(card_days.fillna(0.0, FEATURES))
    return scored.select(
        *passthrough_cols, positive_probability().alias("fraud_probability")
    )
