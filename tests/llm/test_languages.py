import random
from itertools import pairwise, product

import numpy as np
import pytest

from swipelake.llm import queries
from swipelake.llm.languages import (
    forward_backward,
    identify_languages,
    train_language_model,
)
from tests.comparison import collect_rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    languages = ["aa"] * 200 + list(SYLLABLES) * 40
    rows = [
        (n, generate_text(rng, 120, lang), lang, "web")
        for n, lang in enumerate(languages)
    ]
    return train_language_model(
        documents(spark, rows + make_edge_case_rows()), docs_per_language=40
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(0, 3, (12, 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for word_indices in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(word_indices)))
        emission_scores = [scores[word_indices, list(path)].sum() for path in paths]
        weights = np.exp(
            np.add(
                emission_scores,
                [sum(transitions[t] for t in pairwise(p)) for p in paths],
            )
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[word_indices, list(path)] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual = forward_backward(scores, transitions, lengths)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_detects_language_switches_at_correct_byte_offsets(spark, model):
    rng = random.Random(3)
    segments = [
        (lang, generate_text(rng, size, lang))
        for lang, size in (("aa", 9), ("cc", 30), ("bb", 6))
    ]
    text = ", ".join(segment for _, segment in segments)
    (row,) = identify_languages(
        documents(spark, [(1, text, "aa", "web")]), model
    ).collect()
    assert [
        (lang, text.encode()[start:end].decode()) for start, end, lang in row.spans
    ] == segments
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(30 / 45, abs=0.03))
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_returns_prediction_for_every_edge_case_row(spark, model):
    predictions = identify_languages(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        if row.text in (None, "", " \t\r\n", "7"):
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
        else:
            assert (
                row.lang_pred in SYLLABLES
                and 0 < row.score <= 1
                and row["a.b c"] == "mine"
            )
    assert {
        row.lang_pred for row in predictions if row.doc_id in (10_007, 10_010, 10_020)
    } == {"aa"}
    assert identify_languages(documents(spark, []), model).collect() == []


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    predictions_df = identify_languages(
        documents(spark, make_edge_case_rows()), empty_model
    )
    assert set(collect_rows(predictions_df.select("lang_pred", "score"))) == {
        ("und", 0)
    }


def test_language_id_query_is_accurate_on_held_out_documents(spark, sample_data):
    true_labels = {doc_id: lang for doc_id, _, lang, _ in load_sample_rows(sample_data)}
    held_out = queries.language_id(spark, sample_data).filter("held_out").collect()
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )
