"""Predict a transaction's merchant category from the merchant name and amount.

The model is naive Bayes on hashed features, trained in a single counting pass. The name suffix
("... Kitchen") remains informative when the merchant is unseen or its name is misspelled.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.domain import CATEGORIES
from swipelake.models.features import amount_band, add_smoothing_examples
from swipelake.quality.merchant_names import normalize_name


def has_valid_category() -> Column:
    """Return true for rows with a known category and false otherwise, including for nulls."""
    return F.coalesce(F.col("merch_cat").isin(*CATEGORIES), F.lit(False))


def train(history: DataFrame) -> PipelineModel:
    """Fit the model to the rows that have a valid category."""
    features = _feature_columns()
    label = F.array_position(F.lit(list(CATEGORIES)), F.col("merch_cat")) - 1.0
    labelled = history.filter(has_valid_category()).withColumns(
        {"label": label, **features}
    )
    examples = add_smoothing_examples(
        labelled.select("label", *features), range(len(CATEGORIES))
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**17
    )
    return Pipeline(stages=[hasher, NaiveBayes(smoothing=0.01)]).fit(examples)


def predict(model: PipelineModel, txns: DataFrame) -> DataFrame:
    """Add ``predicted_cat`` to typed transactions, ignoring their existing category."""
    category = F.get(F.lit(list(CATEGORIES)), F.col("prediction").cast("int"))
    predictions = model.transform(txns.withColumns(_feature_columns()))
    return predictions.select(*txns.columns, category.alias("predicted_cat"))


def _feature_columns() -> dict[str, Column]:
    normalized_name = normalize_name(F.col("merch_name"))
    return {
        "trait_merchant": normalized_name,
        "trait_ending": F.right(normalized_name, F.lit(5)),
        "trait_amount": amount_band(),
    }
