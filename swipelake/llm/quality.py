"""A quality classifier: logistic regression over hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013), whose L1 penalty keeps most n-gram
weights at exactly zero. A text's score comes from the sparse dot product of its n-gram frequencies
and those weights, so scoring takes a single pass with no shuffle.

Words are runs of alphanumeric characters or runs of other non-whitespace characters. A word that
repeats the previous one maps to a sentinel token, so repetition is learned once, not per word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.llm.arrays import GOLDEN_GAMMA, extend, row_sums, scale
from swipelake.llm.frames import text_or_empty, use_small_batches
from swipelake.llm.texts import (
    Spans,
    Texts,
    rebatch_by_size,
    is_ascii_letter,
    is_in_ascii_range,
    is_non_whitespace,
)
from swipelake.llm.training import train_with_parameter_mixing

_BLOCK_BYTES = 1 << 19
_PASSES_PER_EPOCH = 2
# Bucket 0 holds the intercept. Its feature value is roughly the frequency of a very common word.
_INTERCEPT = 0.1


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-weight learning rate ``alpha / (beta + norm of past gradients)``."""

    alpha: float = 5.0
    beta: float = 0.1
    l1: float = 1e-4
    l2: float = 1e-3

    def weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised, linearised loss."""
        thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return thresholded / ((self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, buckets: np.ndarray, values: np.ndarray, label: float
    ):
        """Update the linear terms and squared gradients in ``state`` from one sparse example."""
        linear, grad_sq_sum = state.take(buckets, axis=0).T
        weights = self.weights(linear, grad_sq_sum)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_grad_sq_sum = grad_sq_sum + gradient * gradient
        sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha
        state[buckets, 0] = linear + gradient - sigma * weights
        state[buckets, 1] = new_grad_sq_sum


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash bucket, over n-grams of up to ``order`` words."""

    weights: np.ndarray
    order: int

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        buckets, words = _ngram_buckets(texts, self.order, len(self.weights))
        totals = row_sums(
            self.weights[buckets].sum(axis=0, dtype=np.float64), words.offsets
        )
        return _sigmoid(
            totals / np.maximum(words.counts, 1) + _INTERCEPT * self.weights[0]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 50_000,
    order: int = 2,
    buckets: int = 1 << 20,
    epochs: int = 3,
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id``, ``label`` 0 or 1) from the full ``text``.

    At most ``max_labels`` labelled ids are sampled by hash. Null ids and labels other than 0 and 1
    are ignored, conflicting labels are averaged, and examples are deduplicated. Null text is
    treated as empty. With no training examples, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )
    examples = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )

    def train_shard(
        state: np.ndarray, shard: pa.Table, rng: np.random.Generator
    ) -> None:
        vectors = list(_sparse_vectors(shard.to_batches(), order, buckets))
        targets = shard["label"].to_pylist()
        for _ in range(_PASSES_PER_EPOCH):
            for i in rng.permutation(len(vectors)):
                ftrl.update(state, *vectors[i], targets[i])

    state = train_with_parameter_mixing(
        examples, np.zeros((buckets, 2), np.float32), train_shard, epochs
    )
    return QualityModel(ftrl.weights(*state.T), order)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed from each document's full text.

    Null and empty texts are scored on the intercept alone. Identical texts get identical scores.
    An existing ``score`` column is replaced, and all other columns pass through.
    """
    use_small_batches(docs.sparkSession)
    return docs.withColumn("score", _score(model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``threshold``, leaving the columns unchanged."""
    use_small_batches(docs.sparkSession)
    return docs.filter(_score(model) >= threshold)


def _score(model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        blocks = rebatch_by_size([pa.record_batch({"text": texts})], _BLOCK_BYTES)
        scores = [model.probabilities(Texts.of(block["text"])) for block in blocks]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return quality(text_or_empty())


def _ngram_buckets(texts: Texts, order: int, buckets: int) -> tuple[np.ndarray, Spans]:
    """Return the buckets of the n-grams ending at each word (one row per n) and the word spans."""
    data = texts.data
    is_alphanumeric = (
        is_ascii_letter(data) | is_in_ascii_range(data, "0", "9") | (data >= 0x80)
    )
    words = texts.runs(is_non_whitespace(data).view(np.uint8) + is_alphanumeric)
    first_word_idx = words.offsets[:-1][words.counts > 0]

    def lag(hashes: np.ndarray) -> np.ndarray:
        shifted = np.roll(hashes, 1)
        shifted[first_word_idx] = 0
        return shifted

    hashes = texts.hashes(words)
    hashes[hashes == lag(hashes)] = GOLDEN_GAMMA
    ngrams = [hashes]
    while len(ngrams) < order:
        ngrams.append(extend(lag(ngrams[-1]), hashes))
    return scale(np.stack(ngrams), buckets - 1) + 1, words


def _sparse_vectors(
    batches: Iterable[pa.RecordBatch], order: int, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse feature vector of (bucket indices, frequencies) for each text."""
    for block in rebatch_by_size(batches, _BLOCK_BYTES):
        ngrams, words = _ngram_buckets(Texts.of(block["text"]), order, buckets)
        for doc_ngrams in np.split(
            ngrams.astype(np.int32), words.offsets[1:-1], axis=1
        ):
            indices, counts = np.unique(doc_ngrams, return_counts=True)
            frequencies = np.append(counts / max(doc_ngrams.shape[1], 1), _INTERCEPT)
            yield np.append(indices, 0), frequencies.astype(np.float32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
