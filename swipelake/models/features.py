"""Feature expressions and utilities shared by the models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.sources.literals import create_literal_df


def log_amount() -> Column:
    """Return ``log1p`` of the absolute transaction amount."""
    return F.log1p(F.abs("txn_amount"))


def amount_band() -> Column:
    """Bucket the amount into categorical bands, each about 1.65 times the previous one."""
    return F.floor(2 * log_amount()).cast("string")


def add_smoothing_examples(examples: DataFrame, labels: Sequence[int]) -> DataFrame:
    """Add one example with null features for each ``label`` (Laplace smoothing).

    This lets a model be fitted with every class even if the training data is empty or single-class.
    """
    priors = create_literal_df(
        examples.sparkSession, ({"label": n} for n in labels), "label double"
    )
    return examples.unionByName(priors, allowMissingColumns=True)


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model to a new directory and reload it as downstream jobs would.

    This also drops the training summary, which references the session and cannot be serialised.
    """
    model.save(path)
    return PipelineModel.load(path)


def positive_probability() -> Column:
    """Extract the probability of label 1 from a binary classifier's output."""
    return vector_to_array(F.col("probability"))[1]
