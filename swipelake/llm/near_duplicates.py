"""Near-duplicate detection using a Chosen Path Jaccard self-join on word n-grams.

1. Documents with identical n-gram sets are collapsed into one node, weighted by document count.
2. All repetitions of the Chosen Path recursion run together. Spark splits oversized buckets level
   by level, and the remaining buckets are processed within tasks. Tasks return a spanning forest
   of the candidate matches rather than every pair.
3. Each connected component is verified exactly against the n-grams of the full texts. Large
   components are split into bounded-size tiles, which return link counts and a spanning forest.

There are therefore no false positives, and a true link is missed only if step 2 leaves its
endpoints in different components. N-grams are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.llm import arrays
from swipelake.llm.chosen_path import (
    MAX_DEPTH,
    SKETCH_SIZE,
    ChosenPath,
    union_components,
)
from swipelake.llm.frames import (
    KeyedRows,
    group_by_shard,
    hash_shard,
    id_sort_key,
    get_shard_count,
    store,
    checkpoint_with_metrics,
    text_or_empty,
)
from swipelake.llm.texts import Texts, rebatch_by_size
from swipelake.operators.graph import components_of_edges
from swipelake.operators.joins import Lookup
from swipelake.session import stage

_BLOCK_BYTES = 1 << 19
_BUCKET_MEMBERS = 4096
_SHARD_MEMBERS = 50_000
_TILE_SIDE_SETS = 1024
_TILE_SIDE_SHINGLES = 500_000
_SHARD_SHINGLES = 500_000
_MATRIX_CELLS = 1 << 20


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, ngram: int = 5, recall: float = 0.995
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``kept`` for every row.

    Two rows are linked if the word n-gram sets (n = ``ngram``) of their full texts have a Jaccard
    similarity of at least ``threshold``. Words are split on ASCII whitespace and compared exactly.
    A text with fewer than ``ngram`` words is a single n-gram, so null and empty texts link only to
    each other. ``recall`` is the minimum probability of finding a link.

    A class is a connected component of linked rows. Its id is its smallest ``doc_id`` (nulls last),
    and exactly one row with that id is kept. Duplicate rows are linked like any identical texts.
    Other columns are ignored, and empty input produces empty output.
    """
    keyed = KeyedRows(docs.select("doc_id", "text"))
    return _cluster_near_duplicates(keyed, threshold, ngram, recall).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, ngram: int = 5, recall: float = 0.995
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns unchanged."""
    keyed = KeyedRows(docs)
    return keyed.without(
        _cluster_near_duplicates(keyed, threshold, ngram, recall).filter(~F.col("kept"))
    )


def _cluster_near_duplicates(
    keyed: KeyedRows, threshold: float, ngram: int, recall: float
) -> DataFrame:
    chosen_path = ChosenPath.for_recall(threshold, recall)
    doc_id = F.col("row.doc_id").cast("long").alias("doc_id")
    texts = keyed.rows.select("row_key", doc_id, text_or_empty("row.text"))
    signatures = stage(_compute_signatures(texts, chosen_path, ngram))
    first_row = F.min(F.struct(id_sort_key().alias("order"), "row_key", "doc_id"))
    sets = signatures.groupBy("digest", "size", "sketch", "paths").agg(
        first_row.alias("first"),
        first_row["row_key"].alias("node"),
        F.count("*").alias("weight"),
    )
    with keyed.slim_steps():
        sets, metrics = checkpoint_with_metrics(sets, stage, sets=F.count("*"))
        components = components_of_edges(
            _find_candidate_edges(sets, metrics["sets"], chosen_path), "node", "anchor"
        )
        verified_edges = _verify_candidates(
            components.join(sets, "node"), texts, threshold, ngram
        )
    verified_edges = store(verified_edges)
    with keyed.slim_steps():
        cluster_lookup = Lookup(
            _summarise_clusters(sets, verified_edges), ["digest"], load="weight"
        )
    return cluster_lookup.join(signatures.select("row_key", "doc_id", "digest")).select(
        "doc_id",
        F.coalesce("keeper.doc_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.zeroifnull("n_links").alias("n_links"),
        (F.coalesce("keeper.row_key", "row_key") == F.col("row_key")).alias("kept"),
        "row_key",
    )


def _build_shingle_sets(texts: Texts, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as a flat array with per-text offsets."""
    words = texts.words()
    padded_offsets = arrays.lengths_to_offsets(np.maximum(words.counts, ngram))
    word_hashes = np.zeros(padded_offsets[-1] + ngram, np.uint64)
    word_hashes[arrays.concat_ranges(padded_offsets[:-1], words.counts)] = texts.hashes(
        words
    )
    rolling_hashes = word_hashes[: padded_offsets[-1]].copy()
    for shift in range(1, ngram):
        rolling_hashes *= arrays.GOLDEN_GAMMA
        rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
    counts = np.diff(padded_offsets) - ngram + 1
    shingles = arrays.mix64(
        rolling_hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]
    )
    offsets = arrays.lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_new = arrays.changes(shingles)
    is_new[offsets[:-1]] = True
    return shingles[is_new], arrays.lengths_to_offsets(is_new)[offsets]


def _compute_signatures(
    texts: DataFrame, chosen_path: ChosenPath, ngram: int
) -> DataFrame:
    """Compute each shingle set's 128-bit ``digest``, ``size``, ``sketch`` and initial ``paths``."""

    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BLOCK_BYTES):
            shingles, offsets = _build_shingle_sets(Texts.of(batch["text"]), ngram)
            sums = [
                arrays.row_sums(values, offsets)
                for values in (shingles, arrays.mix64(shingles))
            ]
            sketches, paths = chosen_path.embed(shingles, offsets)
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "doc_id": batch["doc_id"],
                    "digest": _encode_sketches(np.column_stack(sums)),
                    "size": np.diff(offsets),
                    "sketch": _encode_sketches(sketches),
                    "paths": arrays.matrix_to_list_array(paths.astype(np.int64)),
                }
            )

    schema = "row_key long, doc_id long, digest binary, size long, sketch binary, paths array<long>"
    return texts.mapInArrow(compute_batch_signatures, schema)


def _find_candidate_edges(
    sets: DataFrame, set_count: int, chosen_path: ChosenPath
) -> DataFrame:
    """Return ``node`` to ``anchor`` edges connecting all candidate matches the recursion finds.

    Members of an oversized bucket are compared with its pivot (the smallest node), which becomes
    the anchor of those that match. The bucket is then split; an oversized child bucket whose
    members all share one anchor needs no further processing.
    """
    root_columns = F.col("node").alias("anchor"), F.explode("paths").alias("path")
    members = sets.select("node", "sketch", *root_columns)
    total_members = set_count * chosen_path.roots
    edges, buckets = [], []
    for depth in range(1, MAX_DEPTH + 1):
        members = members.withColumn("depth", F.lit(depth))
        oversized = _find_oversized_buckets(members, sets)
        if oversized.row_count == 0:
            buckets.append(members)
            break
        buckets.append(oversized.join(members, "left_anti"))
        unresolved = oversized.join(members, "inner").filter("is_open")
        if depth == MAX_DEPTH:
            tiled = _assign_tiles(
                unresolved, "path", F.ceil(2 * F.col("members") / _BUCKET_MEMBERS)
            )
            tiled = tiled.withColumn("path", F.col("tile")).select(*members.columns)
            members, metrics = checkpoint_with_metrics(tiled, stage, rows=F.count("*"))
            buckets.append(members)
        else:
            members, metrics = checkpoint_with_metrics(
                _split_buckets(unresolved, chosen_path), stage, rows=F.count("*")
            )
            edges.append(members.select("node", "anchor"))
        total_members += metrics["rows"]

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        node_ids, first_idx, node_idx = np.unique(
            shard["node"], return_index=True, return_inverse=True
        )
        paths = shard["path"].to_numpy().view(np.uint64)
        sketches = _decode_sketches(shard["sketch"])
        labels = chosen_path.connect(
            paths, shard["depth"].to_numpy(), node_idx, sketches[first_idx]
        )
        non_roots = np.flatnonzero(labels != np.arange(len(node_ids)))
        return pa.table(
            {"node": node_ids[non_roots], "anchor": node_ids[labels[non_roots]]}
        )

    num_shards = get_shard_count(total_members, _SHARD_MEMBERS)
    sharded = reduce(DataFrame.unionByName, buckets).select(
        "*", hash_shard(num_shards, "path")
    )
    shard_edges = group_by_shard(sharded, num_shards).applyInArrow(
        find_shard_edges, "node long, anchor long"
    )
    return reduce(DataFrame.union, edges, shard_edges)


def _find_oversized_buckets(members: DataFrame, sets: DataFrame) -> Lookup:
    buckets = members.groupBy("path").agg(
        F.count("*").alias("members"),
        F.min("node").alias("pivot"),
        (F.min("anchor") != F.max("anchor")).alias("is_open"),
    )
    pivots = sets.select(
        F.col("node").alias("pivot"), F.col("sketch").alias("pivot_sketch")
    )
    oversized = buckets.filter(F.col("members") > _BUCKET_MEMBERS).join(pivots, "pivot")
    return Lookup(oversized, ["path"], load="members")


def _split_buckets(members: DataFrame, chosen_path: ChosenPath) -> DataFrame:
    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = _decode_sketches(batch["sketch"])
            matches = chosen_path.may_match(
                sketches, _decode_sketches(batch["pivot_sketch"])
            )
            anchors = np.where(matches, batch["pivot"], batch["anchor"])
            row_idx, paths = chosen_path.split(
                batch["path"].to_numpy().view(np.uint64), sketches
            )
            children = batch.select(["node", "sketch"]).append_column(
                "anchor", pa.array(anchors)
            )
            yield children.take(row_idx).append_column(
                "path", pa.array(paths.view(np.int64))
            )

    return members.mapInArrow(
        split_batches, "node long, sketch binary, anchor long, path long"
    )


def _assign_tiles(rows: DataFrame, group_col: str, num_blocks: Column) -> DataFrame:
    """Replicate each ``node`` to ``num_blocks`` tiles so that every pair in a group shares a tile.

    Each group is hashed into blocks. A tile pairs two blocks, or one block with itself.
    ``is_left`` and ``is_right`` indicate which sides of the tile a row belongs to.
    """
    block_id = F.pmod(F.xxhash64("node"), num_blocks)
    paired = rows.withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    tile_columns = {
        "tile": F.xxhash64(
            group_col, F.least(block_id, "other"), F.greatest(block_id, "other")
        ),
        "is_left": block_id <= F.col("other"),
        "is_right": block_id >= F.col("other"),
    }
    return paired.withColumns(tile_columns)


def _verify_candidates(
    components: DataFrame, texts: DataFrame, threshold: float, ngram: int
) -> DataFrame:
    """Verify candidates using exact Jaccard similarity.

    Return one row per tile and linked ``node``, with its ``anchor`` and the number of rows it
    matches in that tile (``links``).
    """
    components = stage(components.select("component", "node", "size", "weight"))
    num_blocks = F.ceil(
        F.greatest(F.count("*") / _TILE_SIDE_SETS, F.sum("size") / _TILE_SIDE_SHINGLES)
    )
    load = (num_blocks * F.sum(F.col("size") + SKETCH_SIZE)).alias("load")
    tile_plan = components.groupBy("component").agg(num_blocks.alias("sides"), load)
    tile_plan = Lookup(tile_plan, ["component"], load="load")
    num_shards = get_shard_count(
        tile_plan.rows.agg(F.sum("load")).first()[0] or 0, _SHARD_SHINGLES
    )
    candidates = Lookup(
        tile_plan.join(components, "inner").drop("size", "load"), ["node"]
    )
    members = candidates.join_unique(
        texts.withColumnRenamed("row_key", "node"), "inner"
    )
    tiled = _assign_tiles(members, "component", F.col("sides"))

    def verify_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("tile", "ascending"), ("node", "ascending")])
        sets = []
        for batch in rebatch_by_size(shard.to_batches(), _BLOCK_BYTES):
            shingles, offsets = _build_shingle_sets(Texts.of(batch["text"]), ngram)
            sets += np.split(shingles, offsets[1:-1])
        tiles, nodes, weights, is_left, is_right = (
            shard[name].to_numpy() for name in columns
        )
        labels = np.arange(len(shard))
        links = np.zeros(len(shard), np.int64)
        for row_idx in np.split(
            np.arange(len(shard)), np.flatnonzero(arrays.changes(tiles))[1:]
        ):
            left = np.flatnonzero(is_left[row_idx])
            right = np.flatnonzero(is_right[row_idx])
            is_similar = (
                _jaccard(sets[row_idx[0] : row_idx[-1] + 1], left, right) >= threshold
            )
            is_similar &= left[:, None] != right
            links[row_idx[left]] = is_similar @ weights[row_idx[right]]
            links[row_idx[right]] = weights[row_idx[left]] @ is_similar
            tile_labels, (left_idx, right_idx) = np.arange(len(row_idx)), np.nonzero(
                is_similar
            )
            union_components(tile_labels, left[left_idx], right[right_idx])
            labels[row_idx] = row_idx[tile_labels]
        return pa.table(
            {"node": nodes, "anchor": nodes[labels], "links": links}
        ).filter(links > 0)

    columns = ("tile", "node", "weight", "is_left", "is_right")
    grouped = group_by_shard(
        tiled.select(*columns, "text", hash_shard(num_shards, "tile")), num_shards
    )
    return grouped.applyInArrow(verify_shard, "node long, anchor long, links long")


def _jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities by multiplying binary incidence matrices."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_run_start = arrays.changes(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    row_idx = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    col_idx = np.cumsum(is_run_start[is_shared]) - 1
    width = _MATRIX_CELLS // len(sets)

    intersection = np.zeros((len(left), len(right)))
    for start in range(0, col_idx.max(initial=-1) + 1, width):
        block = slice(*np.searchsorted(col_idx, [start, start + width]))
        incidence = np.zeros((len(sets), col_idx[block][-1] - start + 1), np.float32)
        incidence[row_idx[block], col_idx[block] - start] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)


def _summarise_clusters(sets: DataFrame, verified_edges: DataFrame) -> DataFrame:
    """Return the cluster and link count per ``digest`` for sets with a near or exact duplicate."""
    links = verified_edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked = components_of_edges(verified_edges, "node", "anchor").join(links, "node")
    n_links = (F.zeroifnull("links") + F.col("weight") - 1).alias("n_links")
    component = F.coalesce("component", "node").alias("component")
    duplicates = sets.join(linked, "node", "left").filter(n_links > 0)
    duplicates = stage(
        duplicates.select("digest", "weight", "first", component, n_links)
    )
    clusters = duplicates.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("weight").alias("class_size")
    )
    clustered = Lookup(clusters, ["component"], load="class_size").join(duplicates)
    return clustered.drop("component", "first")


def _encode_sketches(matrix: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _decode_sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Texts.of(column).data.reshape(-1, SKETCH_SIZE)
