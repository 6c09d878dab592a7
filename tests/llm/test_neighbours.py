import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from swipelake.llm import neighbours, queries
from swipelake.llm.neighbours import (
    build_index,
    compute_pruning_thresholds,
    measure_recall,
    search,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
]


def vectors(spark, rows: list[tuple]):
    table = pa.Table.from_pylist(
        [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows], VECTOR_SCHEMA
    )
    extra_columns = {
        name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, "list", "rank")
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def brute_force_neighbours(rows: list[tuple], query_stride: int) -> list[tuple]:
    results = []
    for i, (query_id, query) in enumerate(rows):
        if query_id % query_stride == 0:
            candidates = rows[:i] + rows[i + 1 :]
            nearest = sorted(
                (math.dist(query, vector), vec_id) for vec_id, vector in candidates
            )[:10]
            results += [
                (query_id, rank + 1, *match[::-1]) for rank, match in enumerate(nearest)
            ]
    return results


def test_pruning_drops_distant_candidates_early_and_keeps_close_ones():
    rng = np.random.default_rng(0)
    thresholds = compute_pruning_thresholds(64, 0.01)
    directions = rng.normal(size=(20_000, 64))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)

    def compute_pass_rate(distance: float, blocks: int) -> float:
        block_bytes = [
            block.tobytes() for block in np.hsplit(directions * distance, 4)[:blocks]
        ]
        chunk = {"vec_ids": range(len(directions)), "blocks": block_bytes}
        _, rows = neighbours.prune_candidate_pairs(
            [np.zeros((1, 16))] * blocks, chunk, thresholds[:, None]
        )
        return len(rows) / len(directions)

    assert compute_pass_rate(1, blocks=1) == pytest.approx(0.99, abs=0.003)
    assert (
        compute_pass_rate(0.999, blocks=4) > 0.97
        and compute_pass_rate(2, blocks=1) < 0.03
    )


def test_clustered_data_needs_few_probes_despite_duplicate_vector_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_SHARD_VALUES", 400 * 40)
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 50)
    rng = np.random.default_rng(1)
    points = rng.normal(0, 4, (12, 40))[rng.integers(0, 12, 1800)]
    points += rng.normal(size=points.shape)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = vectors(spark, rows)
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.probes < len(index.quantiser.centroids) / 3

    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(rows, 20)
    }
    recall = (
        len(
            ground_truth
            & set(collect_rows(search(index, queries_df).select("query_id", "vec_id")))
        )
        / 900
    )
    assert recall >= 0.95 and measure_recall(index, queries_df) == pytest.approx(recall)
    exhaustive_index = replace(index, probes=len(index.quantiser.centroids))
    assert_same_rows(
        search(exhaustive_index, queries_df, significance=0),
        brute_force_neighbours(rows, 20),
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 1.0]),
        (7, [1.0, 2.0]),
        (5, [2.0, 1.0]),
        *[(10, [3.0, 3.0])] * 2,
    ]
    edge_case_rows = [
        (20, [1.0]),
        (None, [1.0, 1.0]),
        *((30 + 10 * n, v) for n, v in enumerate(INVALID_EMBEDDINGS)),
    ]
    vectors_df = vectors(spark, valid_rows + edge_case_rows)
    result_df = search(build_index(vectors_df), vectors_df.filter("vec_id % 10 = 0"))
    assert_same_rows(
        result_df, brute_force_neighbours([*valid_rows, (20, [1.0, 0.0])], 10)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        search(build_index(vectors(spark, rows)), vectors(spark, rows)).collect() == []
    )


def test_query_recall_is_at_least_90_percent(spark, data_root):
    table = pq.read_table(
        f"{data_root}/sf0.1/embeddings.parquet", columns=VECTOR_SCHEMA.names
    )
    rows = list(zip(*table.to_pydict().values()))
    ground_truth = {(row[0], row[2]) for row in brute_force_neighbours(rows, 100)}
    actual = collect_rows(queries.nearest_neighbours(spark, f"{data_root}/sf0.1"))
    vector_by_id = dict(rows)
    assert len(actual) == len(ground_truth)
    assert len(ground_truth & {(row[0], row[2]) for row in actual}) >= 0.9 * len(
        ground_truth
    )
    distances = [
        math.dist(vector_by_id[query_id], vector_by_id[vec_id])
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(distances, rel=1e-14)
