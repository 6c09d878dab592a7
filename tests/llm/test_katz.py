import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from swipelake.llm import katz, queries
from swipelake.llm.katz import KatzModel, good_turing_discounts, score_katz, train_katz
from tests.comparison import collect_rows
from tests.llm.corpora import (
    documents,
    doc_id_sort_key,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    split_words,
)


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the textbook Katz backoff model."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.events(text)):
            for start in range(order):
                self.followers[context[start:]][word] += 1
        self.unigrams = self.followers[()]
        self.classes = defaultdict(Counter)
        for context, counts in self.followers.items():
            self.classes[len(context)].update(counts.values())
        self.tokens, self.weights = self.unigrams.total(), cache(self.weights)

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        padded = [""] * (self.order - 1) + words
        return [
            (tuple(padded[i : i + self.order - 1]), w)
            for i, w in enumerate([*words, ""])
        ]

    def discounted(self, context: tuple, count: int) -> float:
        n = self.classes[len(context)]
        if count > 5 or n[1] in (0, 6 * n[6]):
            return count
        cutoff_term = 6 * n[6] / n[1]
        ratio = ((count + 1) * n[count + 1] / (count * n[count]) - cutoff_term) / (
            1 - cutoff_term
        )
        return count * ratio if 0 < ratio < 1 else count

    def weights(self, context: tuple) -> tuple[dict[str, float], float]:
        counts = self.followers.get(context, Counter())
        discounted_counts = {
            word: self.discounted(context, count) for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        backoff = (1 - sum(discounted_counts.values()) / total) / (1 - lower_order_mass)
        return {
            word: count / total for word, count in discounted_counts.items()
        }, backoff

    def probability(self, context: tuple, word: str) -> float:
        observed_probs, backoff = self.weights(context)
        if word in observed_probs:
            return observed_probs[word]
        if context:
            return backoff * self.probability(context[1:], word)
        return backoff / (len(self.unigrams) + 1)

    def figures(self, text: str | None) -> tuple[int, int, float, float]:
        ngrams = self.events(text)
        counts = np.array([self.unigrams[word] for _, word in ngrams])
        baseline = np.log10(
            (counts + 0.1) / (self.tokens + 0.1 * (len(self.unigrams) + 1))
        ).sum()
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return len(ngrams), np.count_nonzero(counts), baseline, score


def assert_close(actual: list[tuple], expected: list[tuple]):
    actual, expected = (
        sorted((doc_id_sort_key(doc_id), *rest) for doc_id, *rest in rows)
        for rows in (actual, expected)
    )
    assert actual == [pytest.approx(row, rel=1e-9, abs=1e-8) for row in expected]


def training_rows() -> list[tuple]:
    """Generate a skewed corpus in which one bigram accounts for a third of the tokens."""
    rng = random.Random(8)
    sentences = [
        f"{generate_text(rng, 2)} Of the {generate_text(rng, 2, 'bb')}"
        for _ in range(2400)
    ]
    return [(n, " ".join(sentences[n * 8 : n * 8 + 8])) for n in range(300)]


def test_total_good_turing_discount_equals_singleton_count():
    count_of_counts = np.array([0, 9000, 2500, 1100, 600, 370, 250, 4000])
    assert count_of_counts @ good_turing_discounts(count_of_counts) == pytest.approx(
        9000
    )
    assert not good_turing_discounts(np.zeros(8)).any()


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_model_when_hot_contexts_are_split(spark, root, order):
    rows = training_rows() + make_edge_case_rows()
    train_katz(documents(spark, rows[30:-2]), order, root, shard_bytes=48_000)
    model = KatzModel.load(spark, root)
    reference = ReferenceKatzModel([row[1] for row in rows[30:-2]], order)
    assert len(model.layout.hot) > order and model.layout.exchange.shards > 4
    assert (model.tokens, model.vocabulary) == (
        reference.tokens,
        len(reference.unigrams),
    )
    actual = collect_rows(score_katz(documents(spark, rows), model))
    assert_close(
        actual, [(doc_id, *reference.figures(text)) for doc_id, text, *_ in rows]
    )

    rare_context = reference.events(rows[40][1])[1][0]
    for context in (("of", "the"), ("", ""), ("never", "seen"), rare_context):
        in_vocab_mass = sum(
            reference.probability(context[1 - order :], word)
            for word in reference.unigrams
        )
        oov_mass = reference.probability(context[1 - order :], "?") * (
            model.vocabulary + 1
        )
        assert in_vocab_mass + oov_mass == pytest.approx(1, abs=1e-9)


def zipf_rows() -> list[tuple]:
    """Generate documents with Zipf-distributed words, so that most n-grams occur once."""
    ranks = np.random.default_rng(3).zipf(1.15, (200, 200)) % 3000
    return [
        (n, " ".join(f"w{rank}" for rank in doc_ranks))
        for n, doc_ranks in enumerate(ranks)
    ]


def test_saved_trigram_model_is_smaller_than_training_text(spark, root):
    rows = zipf_rows()
    train_katz(documents(spark, rows), 3, root, shard_bytes=72_000)
    model_bytes = sum(path.stat().st_size for path in Path(root).rglob("*.parquet"))
    assert model_bytes < sum(len(text) for _, text in rows)


def test_higher_order_scores_match_reference_with_multi_pass_exchange(
    spark, monkeypatch
):
    monkeypatch.setattr(katz, "_WAVE_FAN_OUT", 8)
    rows = zipf_rows()
    model = train_katz(documents(spark, rows[60:]), 4, shard_bytes=3000)
    waves = katz._plan_waves(model.layout, 1)
    assert (
        len(waves) == 3
        and waves[0].exchange.shards > 8
        and model.levels[2].counts.any()
    )
    reference = ReferenceKatzModel([text for _, text in rows[60:]], 4)
    actual = collect_rows(score_katz(documents(spark, rows), model, waves=1))
    assert_close(actual, [(doc_id, *reference.figures(text)) for doc_id, text in rows])


def test_hot_bigram_tokens_are_balanced_across_shards(spark):
    rows = [(n, "of the " * 50) for n in range(400)]
    layout = katz._plan_layout(
        documents(spark, rows).select("text"), order=2, shard_bytes=15_000
    )
    ngrams, offsets = katz._Grams.of_texts(
        pa.record_batch({"text": [rows[0][1]] * 400}), 2, layout
    )
    shard_loads = np.bincount(
        ngrams.shards_to_ask(layout, np.repeat(np.arange(400), np.diff(offsets)))
    )
    assert len(shard_loads) == 10 and shard_loads.max() < 1.5 * shard_loads.mean()


def test_training_and_scoring_handle_empty_input(spark):
    model = train_katz(documents(spark, []))
    assert collect_rows(score_katz(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0)
    ]
    assert collect_rows(score_katz(documents(spark, []), model)) == []


def test_katz_query_matches_reference_model_and_beats_baseline(spark, sample_data):
    rows = [
        (n, zlib.crc32(b"%d" % n) % 10 == 0, text)
        for n, text, *_ in load_sample_rows(sample_data)
    ]
    reference = ReferenceKatzModel(
        [text for _, held_out, text in rows if not held_out], 3
    )
    actual = collect_rows(queries.katz_scores(spark, sample_data))
    assert {row[4] for row in actual} == {reference.tokens}
    expected = [
        (doc_id, held_out, *reference.figures(text)) for doc_id, held_out, text in rows
    ]
    assert_close([row[:4] + row[5:] for row in actual], expected)
    assert (
        sum(score - baseline for _, held_out, *_, baseline, score in actual if held_out)
        > 0
    )
