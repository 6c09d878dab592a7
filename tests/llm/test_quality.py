import math
import random

import numpy as np
import pytest

from swipelake.llm import queries, training
from swipelake.llm.quality import (
    Ftrl,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.comparison import collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, label int"


def generate_spam(rng: random.Random) -> str:
    """Generate synthetic spam: either all caps with exclamation marks, or repeated words."""
    words = generate_text(rng, 40).split()
    if rng.random() < 0.5:
        return " ".join(f"{word.upper()}!!" for word in words)
    return " ".join(word for word in words[:4] for _ in range(10))


def test_ftrl_updates_match_published_algorithm():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.3, l2=0.1)
    rng = random.Random(0)
    state = np.zeros((6, 2))
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(i):
        if abs(z[i]) <= ftrl.l1:
            return 0.0
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator

    for _ in range(200):
        features = {i: rng.random() for i in rng.sample(range(5), 3)} | {5: 0.001}
        label = int(0 in features)
        ftrl.update(
            state, np.array(list(features)), np.array(list(features.values())), label
        )
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in features.items())))
            - label
        )
        for i, x in features.items():
            sigma = (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])) / ftrl.alpha
            z[i], n[i] = (
                z[i] + error * x - sigma * compute_weight(i),
                n[i] + (error * x) ** 2,
            )
    assert ftrl.weights(*state.T) == pytest.approx(
        [compute_weight(i) for i in range(6)]
    )
    assert compute_weight(0) > 1 and compute_weight(5) == 0


def test_model_trained_across_shards_classifies_unseen_spam_and_prose(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "_SHARD_BYTES", 50_000)
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 40) if n % 4 else generate_spam(rng), "aa", "web")
        for n in range(400)
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    labels = [(n, int(n % 4 > 0)) for n in range(300)]
    labels += [
        (1, 1),
        (2, None),
        (None, 0),
        (10_000, 1),
        (10_001, 0),
        (10_007, 1),
        (10_020, 1),
    ]
    model = train_quality_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), buckets=1 << 17
    )

    scored_df = score_quality(docs_df, model)
    scores = collect_rows(scored_df.select("doc_id", "score"))
    score_by_id = dict(scores)
    assert scored_df.columns == docs_df.columns and len(scores) == docs_df.count()
    assert all(0 <= score <= 1 for _, score in scores)
    assert all((score_by_id[n] >= 0.5) == (n % 4 > 0) for n in range(300, 400))
    assert score_by_id[10_000] == score_by_id[10_001] == score_by_id[10_002]
    high_quality_rows = collect_rows(
        drop_low_quality(docs_df, model, 0.5).select("score")
    )
    assert high_quality_rows == [("mine",)] * sum(score >= 0.5 for _, score in scores)


def test_empty_training_set_yields_neutral_scores(spark):
    model = train_quality_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    scored_df = score_quality(documents(spark, make_edge_case_rows()), model)
    assert set(collect_rows(scored_df.select("score"))) == {(0.5,)}
    assert collect_rows(score_quality(documents(spark, []), model)) == []


def test_query_holdout_accuracy_exceeds_95_percent(spark, larger_data):
    labels_df = spark.read.parquet(f"{larger_data}/labels.parquet")
    holdout_df = (
        queries.quality_classifier(spark, larger_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        np.mean(
            collect_rows(holdout_df.select(holdout_df.predicted == holdout_df.quality))
        )
        > 0.95
    )
