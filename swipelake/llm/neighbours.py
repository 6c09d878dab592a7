"""Approximate nearest neighbour search using inverted lists and adaptive dimension sampling.

Vectors are assigned to their nearest centroid, randomly rotated and stored in column blocks. A
query probes the lists of its nearest centroids. After rotation, the leading columns of a difference
vector give a random estimate of its length (Gao and Long, 2023). After each block, a hypothesis
test prunes candidates that are unlikely to be closer than the query's current k-th neighbour.

The lists are concatenated and split into equal-sized shards, which also splits skewed lists.
Queries are shuffled in blocks to the shards they probe, so the number of queries is not limited.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipelake.llm import arrays
from swipelake.llm.frames import (
    KeyedRows,
    group_by_shard,
    hash_shard,
    get_shard_count,
    store,
    checkpoint_with_metrics,
)

_COLUMNS_PER_BLOCK = 16
_ROWS_PER_CHUNK = 128
_QUERIES_PER_BLOCK = 512
_SHARD_VALUES = 1 << 19
_SAMPLE_VALUES = 1 << 23
_CLUSTERING_ITERATIONS = 8
_CALIBRATION_QUERIES = 256
# Allows for rounding error in squared distances computed from dot products, relative to the norms.
_ROUNDING_TOLERANCE = 1e-9

_CHUNK_SCHEMA = (
    "shard int, list int, row_keys array<long>, vec_ids array<long>, blocks array<binary>, "
    "vectors binary"
)
_MATCH_SCHEMA = (
    "query_key long, query_id long, row_key long, vec_id long, list long, score double"
)


@dataclass(frozen=True)
class Quantiser:
    """Coarse quantiser holding a random rotation and the list centroids in the original space."""

    rotation: np.ndarray
    centroids: np.ndarray

    def matrix(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert embeddings to a matrix with one row per vector, zero-padding short vectors."""
        lengths = pc.list_value_length(embeddings).to_numpy()
        if lengths.max(initial=0) > len(self.rotation):
            raise ValueError(
                f"A vector has more than the index's {len(self.rotation)} components."
            )
        rows = np.zeros((len(lengths), len(self.rotation)))
        rows[np.arange(len(self.rotation)) < lengths[:, None]] = pc.list_flatten(
            embeddings
        )
        return rows

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate the vectors and split them into column blocks."""
        split_points = range(_COLUMNS_PER_BLOCK, len(self.rotation), _COLUMNS_PER_BLOCK)
        return [
            block.copy() for block in np.hsplit(vectors @ self.rotation, split_points)
        ]

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the list id of each vector's nearest centroid."""
        batches = np.array_split(
            vectors, get_shard_count(len(vectors), _QUERIES_PER_BLOCK)
        )
        return np.concatenate(
            [
                _squared_distances(batch, self.centroids).argmin(axis=1)
                for batch in batches
            ]
        )


@dataclass(frozen=True)
class VectorIndex:
    """IVF index stored in ``chunks``. List ``i`` spans rows ``offsets[i]`` to ``offsets[i + 1]``."""

    quantiser: Quantiser
    chunks: DataFrame
    offsets: np.ndarray
    shard_rows: int
    probes: int


def build_index(
    vectors: DataFrame,
    sample_rows: int = 50_000,
    recall: float = 0.98,
    k: int = 10,
    seed: int = 0,
) -> VectorIndex:
    """Index every valid row of ``vectors``, which must have ``vec_id`` and ``embedding`` columns.

    Centroids are fitted on at most ``sample_rows`` rows and 8 million components. A brute-force
    search for a few held-out rows calibrates how many lists to probe to reach ``recall`` at ``k``.

    A row is skipped if its id is null, or its vector is null, empty, all zeros or has a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate rows are indexed separately,
    other columns are ignored, and an empty index returns no matches.
    """
    valid_df, metrics = checkpoint_with_metrics(
        _filter_valid_vectors(vectors),
        rows=F.count("*"),
        width=F.max(F.size("embedding")),
    )
    width = max(metrics["width"], 1)
    rng = np.random.default_rng(seed)
    limit = max(min(sample_rows, _SAMPLE_VALUES // width), 1)
    sample = _sample_vectors(valid_df, metrics["rows"], limit, seed).toArrow()
    holdout_size = min(_CALIBRATION_QUERIES, len(sample) // 2)
    quantiser = _fit_quantiser(
        sample["embedding"][holdout_size:], width, math.isqrt(metrics["rows"]), rng
    )
    index = _build_inverted_lists(valid_df, quantiser)

    ground_truth = _brute_force_search(index, sample[:holdout_size], k).toArrow()
    if len(ground_truth) == 0:
        return index
    distances = _squared_distances(
        quantiser.matrix(sample["embedding"][:holdout_size]), quantiser.centroids
    )
    query_idx = arrays.find_indices(
        ground_truth["query_key"].to_numpy(), sample["row_key"].to_numpy()
    )
    required_probes = (
        distances.argsort(axis=1).argsort(axis=1)[
            query_idx, ground_truth["list"].to_numpy()
        ]
        + 1
    )
    return replace(
        index, probes=int(np.quantile(required_probes, recall, method="higher"))
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, significance: float = 0.002
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` follows the same input rules as the indexed table, and self-matches are excluded.
    The score is the double-precision Euclidean distance between the original vectors, with ties
    broken by the smaller id. A query probes extra lists if needed to reach ``k`` candidates.
    ``significance`` is the maximum probability that a single test wrongly prunes a candidate.
    """
    quantiser = index.quantiser
    queries, metrics = checkpoint_with_metrics(
        _filter_valid_vectors(queries), rows=F.count("*")
    )
    num_blocks = get_shard_count(metrics["rows"], _QUERIES_PER_BLOCK)
    thresholds = compute_pruning_thresholds(len(quantiser.rotation), significance)

    def scan_tile(tile_queries: pa.Table, chunks: pa.Table) -> pa.Table:
        top_k = _TopK(tile_queries, quantiser, k)
        query_blocks = quantiser.column_blocks(top_k.vectors)
        squared_radius = tile_queries["reach"].to_numpy()
        for chunk in chunks.sort_by("list").to_pylist():
            centroid = quantiser.centroids[[chunk["list"]]]
            active_idx = np.flatnonzero(
                _squared_distances(top_k.vectors, centroid)[:, 0] <= squared_radius
            )
            limits = np.outer(thresholds, top_k.bounds(active_idx))
            query_idx, row_idx = prune_candidate_pairs(
                [block[active_idx] for block in query_blocks], chunk, limits
            )
            top_k.offer(active_idx[query_idx], row_idx, chunk)
        return top_k.matches()

    routed = _route_queries(queries, index, k).withColumn(
        "block", hash_shard(num_blocks, "row_key")
    )
    chunks = index.chunks.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    num_tiles = get_shard_count(index.offsets[-1], index.shard_rows) * num_blocks
    tile_id = F.col("shard") * num_blocks + F.col("block")
    query_groups, chunk_groups = (
        group_by_shard(df.withColumn("shard", tile_id), num_tiles)
        for df in (routed, chunks)
    )
    nearest = _select_top_k(
        query_groups.cogroup(chunk_groups).applyInArrow(scan_tile, _MATCH_SCHEMA), k
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 10, sample_rows: int = 500
) -> float:
    """Measure the recall at ``k`` of ``search`` against brute force on a sample of the queries."""
    sample = store(
        _filter_valid_vectors(queries).orderBy(F.xxhash64("row_key")).limit(sample_rows)
    )
    ground_truth = _brute_force_search(index, sample.toArrow(), k).select(
        "query_id", "vec_id"
    )
    ground_truth, metrics = checkpoint_with_metrics(ground_truth, rows=F.count("*"))
    num_missed = ground_truth.exceptAll(
        search(index, sample, k).select("query_id", "vec_id")
    ).count()
    return 1 - num_missed / max(metrics["rows"], 1)


def compute_pruning_thresholds(width: int, significance: float) -> np.ndarray:
    """Return the ``1 - significance`` quantile of the squared-norm fraction seen after each block.

    The fraction in ``d`` of ``width`` rotated columns follows Beta(d / 2, (width - d) / 2).
    """
    thresholds = []
    grid = (np.arange(4096) + 0.5) / 4096
    for num_dims in range(_COLUMNS_PER_BLOCK, width, _COLUMNS_PER_BLOCK):
        log_density = (num_dims / 2 - 1) * np.log(grid) + (
            (width - num_dims) / 2 - 1
        ) * np.log1p(-grid)
        cum_mass = np.cumsum(np.exp(log_density - log_density.max()))
        thresholds.append(
            (np.searchsorted(cum_mass, (1 - significance) * cum_mass[-1]) + 1)
            / len(grid)
        )
    return np.array([*thresholds, 1.0])


def prune_candidate_pairs(
    query_blocks: list[np.ndarray], chunk: dict, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and row indices whose partial distance stays within ``limits[block, query]``."""
    blocks = (
        np.frombuffer(block).reshape(len(chunk["vec_ids"]), -1)
        for block in chunk["blocks"]
    )
    initial_dists = _squared_distances(query_blocks[0], next(blocks))
    query_idx, row_idx = np.nonzero(initial_dists <= limits[0][:, None])
    partial_dists = initial_dists[query_idx, row_idx]
    for query_block, block, limit in zip(query_blocks[1:], blocks, limits[1:]):
        diffs = query_block.take(query_idx, axis=0) - block.take(row_idx, axis=0)
        partial_dists += np.einsum("ij,ij->i", diffs, diffs)
        in_range = partial_dists <= limit[query_idx]
        query_idx = query_idx[in_range]
        row_idx = row_idx[in_range]
        partial_dists = partial_dists[in_range]
    return query_idx, row_idx


class _TopK:
    """Tracks the current ``k`` nearest neighbours of each query in a block."""

    def __init__(self, queries: pa.Table, quantiser: Quantiser, k: int):
        self.keys = queries["row_key"].to_numpy()
        self.ids = queries["vec_id"].to_numpy()
        self.vectors = quantiser.matrix(queries["embedding"])
        self.norms = (self.vectors**2).sum(axis=1)
        fields = [("row_key", "i8"), ("vec_id", "i8"), ("list", "i8"), ("score", "f8")]
        self.nearest = np.zeros((len(queries), k), fields)
        self.nearest["score"] = np.inf

    def bounds(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's maximum squared distance for entering the top k, including ties."""
        squared_dists = self.nearest["score"][query_idx, -1] ** 2
        return squared_dists + _ROUNDING_TOLERANCE * (
            squared_dists + self.norms[query_idx]
        )

    def offer(self, query_idx: np.ndarray, rows: np.ndarray, chunk: dict) -> None:
        """Compute exact distances for (query, row) pairs and merge them into the top k."""
        candidates = np.zeros(len(rows), self.nearest.dtype)
        candidates["row_key"] = np.array(chunk["row_keys"])[rows]
        candidates["vec_id"], candidates["list"] = (
            np.array(chunk["vec_ids"])[rows],
            chunk["list"],
        )
        candidates["score"] = np.linalg.norm(
            self.vectors[query_idx] - _decode_vectors(chunk)[rows], axis=1
        )
        candidates["score"][candidates["row_key"] == self.keys[query_idx]] = np.inf

        updated_idx = np.unique(query_idx)
        k = self.nearest.shape[1]
        merged = np.concatenate([self.nearest[updated_idx].ravel(), candidates])
        merged_query_idx = np.concatenate([np.repeat(updated_idx, k), query_idx])
        order = np.lexsort((merged["vec_id"], merged["score"], merged_query_idx))
        starts = np.searchsorted(merged_query_idx[order], updated_idx)
        self.nearest[updated_idx] = merged[order[starts[:, None] + np.arange(k)]]

    def matches(self) -> pa.Table:
        query_idx, ranks = np.nonzero(np.isfinite(self.nearest["score"]))
        columns = {
            name: self.nearest[name][query_idx, ranks]
            for name in self.nearest.dtype.names
        }
        return pa.table(
            {
                "query_key": self.keys[query_idx],
                "query_id": self.ids[query_idx],
                **columns,
            }
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return KeyedRows(typed.filter(is_valid), "vec_id").rows.select("row_key", "row.*")


def _sample_vectors(valid_df: DataFrame, rows: int, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` rows by hash, filtering out most other rows before the sort."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed)), 11) / 2**53
    return (
        valid_df.filter(hash_fraction * rows < 2 * limit + 100)
        .orderBy(hash_fraction)
        .limit(limit)
    )


def _fit_quantiser(
    sample: pa.ChunkedArray, width: int, max_lists: int, rng: np.random.Generator
) -> Quantiser:
    """Draw a random rotation and run k-means (Lloyd's) with at most one centroid per eight rows."""
    quantiser = Quantiser(
        np.linalg.qr(rng.normal(size=(width, width))).Q, np.zeros((1, width))
    )
    vectors = quantiser.matrix(sample)
    if len(
        initial_centroids := np.unique(
            vectors[: min(max_lists, len(vectors) // 8)], axis=0
        )
    ):
        quantiser = replace(quantiser, centroids=initial_centroids)
    for _ in range(_CLUSTERING_ITERATIONS):
        list_ids = quantiser.nearest_lists(vectors)
        sizes = np.bincount(list_ids, minlength=len(quantiser.centroids))
        sums = arrays.row_sums(
            vectors[np.argsort(list_ids)], arrays.lengths_to_offsets(sizes)
        )
        quantiser.centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return quantiser


def _build_inverted_lists(valid_df: DataFrame, quantiser: Quantiser) -> VectorIndex:
    """Build an uncalibrated index that probes every inverted list."""

    def build_chunks(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("list", "ascending"), ("row_key", "ascending")])
        list_ids = shard["list"].to_numpy()
        vectors = quantiser.matrix(shard["embedding"])
        keys = shard["row_key"].to_numpy()
        ids = shard["vec_id"].to_numpy()
        positions = np.arange(len(list_ids)) - np.searchsorted(list_ids, list_ids)
        starts = np.flatnonzero(positions % _ROWS_PER_CHUNK == 0)
        offsets = np.append(starts, len(list_ids))
        vector_chunks = np.split(vectors, starts[1:])
        chunks = {
            "shard": shard["shard"].take(starts),
            "list": list_ids[starts],
            "row_keys": arrays.to_list_array(keys, offsets),
            "vec_ids": arrays.to_list_array(ids, offsets),
            "blocks": [
                list(map(bytes, quantiser.column_blocks(chunk)))
                for chunk in vector_chunks
            ],
            "vectors": arrays.to_binary_array(
                vectors.ravel(), offsets * vectors.shape[1]
            ),
        }
        return pa.table(chunks)

    @F.arrow_udf("int")
    def nearest_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            quantiser.nearest_lists(quantiser.matrix(embeddings)), pa.int32()
        )

    assigned_df = store(valid_df.withColumn("list", nearest_list("embedding")))
    sizes = np.zeros(len(quantiser.centroids), np.int64)
    for list_id, size in assigned_df.groupBy("list").count().collect():
        sizes[list_id] = size
    offsets = arrays.lengths_to_offsets(sizes)
    shard_rows = max(_SHARD_VALUES // len(quantiser.rotation), _ROWS_PER_CHUNK)
    start, size = (F.lit(values)[F.col("list")] for values in (offsets, sizes))
    shard_id = F.floor((start + F.pmod(F.xxhash64("row_key"), size)) / shard_rows).cast(
        "int"
    )
    grouped = group_by_shard(
        assigned_df.withColumn("shard", shard_id),
        get_shard_count(offsets[-1], shard_rows),
    )
    chunks = store(grouped.applyInArrow(build_chunks, _CHUNK_SCHEMA))
    return VectorIndex(quantiser, chunks, offsets, shard_rows, len(sizes))


def _route_queries(queries: DataFrame, index: VectorIndex, k: int) -> DataFrame:
    """Replicate each query per probed ``shard``, adding its squared probe radius as ``reach``."""
    quantiser = index.quantiser
    probes = index.probes
    sizes = np.diff(index.offsets)
    first_shards = index.offsets[:-1] // index.shard_rows
    shard_counts = np.where(
        sizes > 0, (index.offsets[1:] - 1) // index.shard_rows - first_shards + 1, 0
    )

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_idx, vector in enumerate(quantiser.matrix(batch["embedding"])):
                distances = ((quantiser.centroids - vector) ** 2).sum(axis=1)
                order = np.argsort(distances)
                list_ids = order[
                    : max(probes, np.searchsorted(np.cumsum(sizes[order]), k + 1) + 1)
                ]
                squared_radius = (
                    distances[list_ids[-1]] * (1 + _ROUNDING_TOLERANCE)
                    + _ROUNDING_TOLERANCE * vector @ vector
                )
                shard_ids = np.unique(
                    arrays.concat_ranges(first_shards[list_ids], shard_counts[list_ids])
                )
                replicas = batch.take(np.full(len(shard_ids), query_idx))
                replicas = replicas.append_column(
                    "reach", pa.array(np.full(len(shard_ids), squared_radius))
                )
                yield replicas.append_column("shard", pa.array(shard_ids, pa.int32()))

    schema = (
        "row_key long, vec_id long, embedding array<double>, reach double, shard int"
    )
    return queries.mapInArrow(route_batches, schema)


def _brute_force_search(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact nearest neighbours of a few queries to calibrate and evaluate the index."""
    quantiser = index.quantiser

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TopK(queries, quantiser, k)
        query_idx = np.arange(len(queries))
        for batch in batches:
            for chunk in batch.to_pylist():
                squared_dists = _squared_distances(
                    top_k.vectors, _decode_vectors(chunk)
                )
                top_k.offer(
                    *np.nonzero(squared_dists <= top_k.bounds(query_idx)[:, None]),
                    chunk,
                )
        yield from top_k.matches().to_batches()

    queries = queries.take(np.arange(len(queries)))
    return _select_top_k(
        index.chunks.drop("blocks").mapInArrow(scan_partition, _MATCH_SCHEMA), k
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_key").orderBy("score", "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _decode_vectors(chunk: dict) -> np.ndarray:
    return np.frombuffer(chunk["vectors"]).reshape(len(chunk["vec_ids"]), -1)


def _squared_distances(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between two sets of vectors."""
    return (
        (rows**2).sum(axis=1)[:, None]
        - 2 * rows @ other_rows.T
        + (other_rows**2).sum(axis=1)
    )
