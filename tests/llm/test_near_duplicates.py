import random
from itertools import combinations

import numpy as np
import pytest

from swipelake.llm import chosen_path, near_duplicates, queries
from swipelake.llm.chosen_path import ChosenPath
from swipelake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    doc_id_sort_key,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    split_words,
)


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: doc_id_sort_key(row[0]))
    doc_words = [split_words(row[1]) for row in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in doc_words
    ]
    labels = np.arange(len(rows))
    degrees = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            labels[labels == max(labels[[left, right]])] = min(labels[[left, right]])
    return [
        (row[0], rows[label][0], sum(labels == label), degrees[i], i == label)
        for i, (row, label) in enumerate(zip(rows, labels))
    ]


def corpus() -> list[tuple]:
    """Build a corpus with a dense cluster and a transitive chain of near-duplicates.

    Also includes one pair exactly at the Jaccard threshold and one just below it.
    """
    rng = random.Random(9)
    base = generate_text(rng, 110).split()
    long_text = generate_text(rng, 300).split()
    cluster = [base[:i] + [f"changed{i}"] + base[i + i % 3 :] for i in range(0, 110, 2)]
    chain = [long_text[i : i + 100] for i in range(0, 200, 8)]
    boundary_docs = [
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in zip("aabb", (54, 44, 54, 43))
    ]
    texts = [*map(" ".join, cluster + cluster[:5] + chain + boundary_docs)]
    texts += [generate_text(rng, 30) for _ in range(40)]
    return list(zip(rng.sample(range(900), 900), texts)) + make_edge_case_rows()


def test_oversized_buckets_and_tiled_clusters_preserve_all_edges(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BUCKET_MEMBERS", 10)
    monkeypatch.setattr(near_duplicates, "MAX_DEPTH", 2)
    monkeypatch.setattr(near_duplicates, "_TILE_SIDE_SETS", 16)
    monkeypatch.setattr(near_duplicates, "_SHARD_SHINGLES", 30_000)
    monkeypatch.setattr(chosen_path, "_BRUTE_FORCE_SIZE", 3)
    assert_same_rows(
        find_near_duplicates(documents(spark, corpus())),
        brute_force_near_duplicates(corpus()),
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark, nothing_fits_broadcast):
    docs_df = documents(spark, corpus())
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(collect_rows(deduped_df)) <= set(
        collect_rows(docs_df)
    )
    assert_same_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in brute_force_near_duplicates(corpus()) if row[-1]],
    )


@pytest.mark.parametrize("recall", [0.6, 0.995])
def test_meets_recall_at_threshold_without_brute_force_fallback(monkeypatch, recall):
    monkeypatch.setattr(chosen_path, "_BRUTE_FORCE_SIZE", 0)
    search = ChosenPath.for_recall(0.8, recall)
    num_pairs = 2000
    shingles = np.random.default_rng(1).integers(0, 2**64, (num_pairs, 100), np.uint64)
    pair_shingles = np.hstack([shingles[:, :90], shingles[:, 10:]]).ravel()
    sketches, roots = search.embed(pair_shingles, np.arange(2 * num_pairs + 1) * 90)
    nodes = np.repeat(np.arange(2 * num_pairs), search.roots)
    paths = roots.ravel()
    for _ in range(chosen_path.MAX_DEPTH - 1):
        row_indices, paths = search.split(paths, sketches[nodes])
        nodes = nodes[row_indices]
    colliding = np.unique(
        nodes[(nodes % 2 == 0) & np.isin(paths, paths[nodes % 2 == 1])]
    )
    assert (
        search.may_match(sketches[colliding], sketches[colliding + 1]).sum() / num_pairs
        > recall - 0.005
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_data):
    expected = brute_force_near_duplicates(load_sample_rows(sample_data))
    assert_same_rows(queries.jaccard_join(spark, sample_data), expected)
