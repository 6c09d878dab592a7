"""Predict a payment's decline probability from features available when it is attempted.

An L2-regularised logistic regression on hashed categorical features gives the baseline odds.
Feature hashing needs no vocabulary, has a fixed size and tolerates unseen values. The number of
cards grows with the data, so per-card adjustments are stored in a lookup table and joined.
"""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.domain import APPROVED, DECLINED
from swipelake.functions.conditions import has_status, present
from swipelake.models.features import (
    amount_band,
    positive_probability,
    save_and_reload,
    add_smoothing_examples,
)
from swipelake.operators.joins import join_lookup
from swipelake.session import checkpoint_and_measure

_CATEGORICAL = (
    "card_company",
    "merch_name",
    "merch_cat",
    "pay_meth",
    "city",
    "txn_type",
)
_HASH_BUCKETS = 2**14

# Precision of the prior on each weight: a value needs dozens of rows to get a meaningful weight.
_L2_PENALTY = 8.0
# Pseudo-count for smoothing a card's decline rate towards the regression's prediction.
_PRIOR_ROWS = 60


class DeclineModel(NamedTuple):
    """A baseline regression and per-card multipliers for its predicted decline odds."""

    regression: PipelineModel
    cards: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DeclineModel":
        """Load the model that ``train`` saved to ``path``."""
        return cls(
            PipelineModel.load(f"{path}/regression"),
            spark.read.parquet(f"{path}/cards"),
        )


def train(history: DataFrame, path: str) -> DeclineModel:
    """Fit the model to the approved and declined rows, and save it to ``path``."""
    features = _feature_columns()
    label = has_status(DECLINED).cast("double").alias("label")
    train_txns = history.filter(has_status(APPROVED, DECLINED)).withColumns(features)
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    labelled = add_smoothing_examples(
        train_txns.select(label, "card_number", *features), [0, 1]
    )
    hashed = hasher.transform(labelled).drop(*features)
    examples, metrics = checkpoint_and_measure(hashed, rows=F.count("*"))

    lr_model = LogisticRegression(
        regParam=_L2_PENALTY / metrics["rows"],
        standardization=False,
        maxIter=40,
        tol=1e-5,
    ).fit(examples)
    regression = save_and_reload(
        PipelineModel([hasher, lr_model]), f"{path}/regression"
    )
    _compute_card_odds_factors(regression.stages[-1].transform(examples)).write.parquet(
        f"{path}/cards"
    )
    return DeclineModel(regression, history.sparkSession.read.parquet(f"{path}/cards"))


def score(model: DeclineModel, txns: DataFrame) -> DataFrame:
    """Add ``decline_probability`` to typed transactions, ignoring their status."""
    enriched = join_lookup(txns, model.cards, ["card_number"], load="card_rows")
    scored = model.regression.transform(enriched.withColumns(_feature_columns()))
    base_probability = positive_probability()
    weighted = base_probability * F.coalesce("odds_factor", F.lit(1.0))
    probability = weighted / (weighted + (1 - base_probability))
    return scored.select(*txns.columns, probability.alias("decline_probability"))


def _compute_card_odds_factors(scored: DataFrame) -> DataFrame:
    row_count = F.count("*")
    expected_rate = F.avg(positive_probability())
    smoothed_rate = (F.sum("label") + _PRIOR_ROWS * expected_rate) / (
        row_count + _PRIOR_ROWS
    )
    odds_ratio = F.try_divide(
        smoothed_rate * (1 - expected_rate), (1 - smoothed_rate) * expected_rate
    )
    by_card = scored.filter(present("card_number")).groupBy("card_number")
    return by_card.agg(row_count.alias("card_rows"), odds_ratio.alias("odds_factor"))


def _feature_columns() -> dict[str, Column]:
    hour = F.hour("txn_datetime")
    return {
        **{f"trait_{name}": F.col(name) for name in _CATEGORICAL},
        "trait_hour": hour.cast("string"),
        "trait_amount": amount_band(),
        "trait_amount_at_night": F.when(hour < 6, amount_band()),
    }
