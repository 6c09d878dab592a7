import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from swipelake.llm import mixing, queries
from swipelake.llm.mixing import mix_sources, plan_mix, allocate_targets
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    split_words,
)

WEIGHTS = {"hot": 1, "mid": 2, "rare": 5, None: 1, "odd": 1}


def corpus() -> list[tuple]:
    rng = random.Random(13)
    sources = (
        ["hot"] * 700 + ["mid"] * 300 + ["rare"] * 10 + ["unwanted"] * 20 + [None] * 30
    )
    return [
        (doc_id, generate_text(rng, int(rng.lognormvariate(4, 1))), "aa", source)
        for doc_id, source in enumerate(sources)
    ] + make_edge_case_rows()


def test_redistributes_excess_until_targets_are_within_caps():
    caps = np.array([6, 35, 900, 900, 0])
    assert allocate_targets(caps, np.array([3, 2, 1, 0, 2]), 100).tolist() == [
        6,
        35,
        59,
        0,
        0,
    ]
    assert allocate_targets(caps, np.array([1, 1, 0, 0, 0]), 100).tolist() == [
        6,
        35,
        0,
        0,
        0,
    ]
    with pytest.raises(ValueError):
        allocate_targets(caps, np.array([1, -1, 0, 0, 0]), 100)


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_LOT_DOCUMENTS", 200)
    docs_df = documents(spark, corpus())
    by_source = defaultdict(list)
    plan = plan_mix(docs_df, WEIGHTS).collect()
    expected = [
        (doc_id, source, len(split_words(text))) for doc_id, text, _, source in corpus()
    ]
    assert_same_rows([row[:3] for row in plan], expected)
    assert all(0 <= row.copies <= 3 * bool(row.size) for row in plan)
    for row in plan:
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, abs=0.2
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 0 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    for source in ("hot", "mid", "rare", "unwanted", None):
        sampled_size = sum(row.copies * row.size for row in by_source[source])
        assert sampled_size == pytest.approx(by_source[source][0].target, rel=0.002)
    assert by_source["mid"][0].target == pytest.approx(2 * by_source["hot"][0].target)
    assert_same_rows(plan_mix(docs_df.repartition(7), WEIGHTS), plan)

    mixed_df = mix_sources(docs_df.filter("source <> 'odd'"), WEIGHTS)
    copies_df = plan_mix(docs_df.filter("source <> 'odd'"), WEIGHTS).select(
        "doc_id", "copies"
    )
    assert mixed_df.dtypes == docs_df.dtypes and set(collect_rows(mixed_df)) <= set(
        collect_rows(docs_df)
    )
    assert Counter(row[0] for row in collect_rows(mixed_df)) == Counter(
        dict(collect_rows(copies_df))
    )


def test_copy_counts_are_rounded_separately_for_duplicate_rows(spark):
    rows = [(1, "a b", "aa", "repeated")] * 90 + [
        (n, "a b", "aa", "other") for n in range(2, 32)
    ]
    mixed_df = mix_sources(documents(spark, rows), {"repeated": 1, "other": 1})
    assert Counter(collect_rows(mixed_df.select("source"))) == {
        ("repeated",): 60,
        ("other",): 60,
    }


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), WEIGHTS).collect() == []


def test_query_samples_each_source_to_its_target_size(spark, larger_data):
    source_by_id = {
        doc_id: source for doc_id, _, _, source in load_sample_rows(larger_data)
    }
    sampled_sizes = Counter()
    targets = {}
    total_size = 0
    for row in queries.source_mix(spark, larger_data).collect():
        sampled_sizes[source_by_id[row.doc_id]] += row.taken
        targets[source_by_id[row.doc_id]], total_size = (
            row.target,
            total_size + row.size,
        )
    weights = np.resize([1, 2, 3], len(targets))
    ordered_targets = [targets[source] for source in sorted(targets)]
    assert ordered_targets == pytest.approx(total_size * weights / weights.sum())
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01)
