"""Exact substring deduplication across documents, using suffix arrays (Lee et al., 2022).

A suffix array only finds duplicates within its own shard, so the corpus is sharded by content:

1. Every window of ``length`` bytes gets an *anchor*, a hash that depends only on those bytes and
   is usually shared by adjacent windows. Identical windows have the same anchor.
2. Windows whose anchor occurs in only one document are pruned. Every other anchor gets a *route*,
   a partition key derived from one of its documents, so a long duplicate stays on one route.
3. Consecutive windows with the same route form a *fragment*. Fragments are deduplicated, sharded
   by route and concatenated into one text per shard, earliest document first.
4. In that text's suffix array, identical windows are adjacent and share a ``length``-byte prefix.
   The leftmost belongs to the earliest document, and the window is removed from all later ones.

Anchors and routes only control partitioning. Hash collisions add work but do not affect results.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from swipelake.llm import arrays
from swipelake.llm.external import (
    LookaheadReader,
    PagedSequence,
    Workspace,
    records,
    sort,
)
from swipelake.llm.frames import (
    group_by_shard,
    shuffle_cleanup,
    hash_shard,
    id_sort_key,
    get_shard_count,
    checkpoint_with_metrics,
    get_task_count,
    text_or_empty,
)
from swipelake.llm.induced_sorting import sort_suffixes
from swipelake.llm.parcels import (
    PAYLOAD_SCHEMA,
    Exchange,
    Records,
    serialize_records,
    concat_records,
    take,
    deserialize_payloads,
)
from swipelake.llm.texts import Spans, Texts, rebatch_by_size
from swipelake.operators.joins import Lookup
from swipelake.session import shared_folder, stage
from swipelake.sources import files

_BLOCK_BYTES = 4 << 20
_SLICE_BYTES = 1 << 17
_BLOCKS_PER_TASK = 4
_ANCHORS_PER_SHARD = 1_000_000
_ANCHORS_PER_FRAGMENT = 48
_MAX_FRAGMENT_WINDOWS = 768

# An anchor shared by a few hundred documents is a hot key. To limit skew, its windows are rehashed
# individually across many routes. Hot anchors are found by sampling; only the hottest are collected.
_HOT_SAMPLE_RATE = 0.02
_HOT_SAMPLE_COUNT = 6
_MAX_HOT_ANCHORS = 250_000

_SEPARATOR, _ALPHABET = 1, 258

_FRAGMENT_SCHEMA = (
    "shard int, block long, offset long, order long, route int, text binary"
)
_MATCH_SCHEMA = (
    "digest binary, uses long, runs array<struct<start:int,stop:int,earliest:long>>"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,stop:long>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = 1 << 20,
    memory_bytes: int = 128 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``kept`` bytes and the ``removed`` byte ranges per row.

    A byte of the full UTF-8 text is removed if it lies in a ``length``-byte window that also occurs
    in a document with a smaller ``doc_id``. Windows never span documents and are matched against
    the original input. Null text is treated as empty, and null ids sort last. Rows that share an id
    are not deduplicated against each other. Other columns are ignored. Empty input returns no rows.

    Shards average ``shard_bytes``. A shard that needs more than ``memory_bytes`` spills to the
    shared folder, which must then be accessible to pyarrow on the executors.
    """
    if length < 1:
        raise ValueError("A window needs at least one byte.")
    spark = docs.sparkSession
    text_bytes = text_or_empty().cast("binary").alias("text")
    texts = docs.select(
        F.col("doc_id").cast("long"), id_sort_key().alias("order"), text_bytes
    )
    workspace_factory = partial(
        Workspace, files.full_uri(spark, shared_folder(spark)), memory_bytes
    )
    with shuffle_cleanup(spark):
        anchor_scheme = _AnchorScheme(length, _find_hot_anchors(texts, length))
        corpus = _Corpus(texts)
        fragments = _extract_fragments(corpus, anchor_scheme)
        digest = F.unhex(F.substring(F.sha2("text", 256), 1, 32))
        fragments = stage(fragments.withColumn("digest", digest), "zstd")
        unique_fragments = fragments.groupBy("route", "digest", "text").agg(
            F.min("order").alias("first"), F.count("*").alias("uses")
        )
        unique_fragments = unique_fragments.coalesce(
            get_task_count(spark, corpus.exchange.shards)
        )
        matches = _find_earliest_occurrences(
            unique_fragments, length, shard_bytes, workspace_factory
        )
        matches = Lookup(matches, ["digest"], load="uses")
    runs = matches.join(fragments.drop("text"), "inner").select("*", F.inline("runs"))
    bounds = ((F.col("offset") + F.col(name)).alias(name) for name in ("start", "stop"))
    duplicate_ranges = runs.filter(F.col("earliest") < F.col("order")).select(
        "shard", "block", *bounds
    )
    cogrouped = corpus.grouped().cogroup(
        group_by_shard(duplicate_ranges, corpus.exchange.shards)
    )
    return cogrouped.applyInArrow(_remove_byte_ranges, _RESULT_SCHEMA)


class _Corpus:
    """Texts checkpointed once as compressed blocks, addressed by block id and byte offset."""

    def __init__(self, texts: DataFrame):
        def serialize_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in rebatch_by_size(batches, _BLOCK_BYTES):
                ids = {
                    "order": block["order"].to_numpy(),
                    "is_null": block["doc_id"].is_null(),
                }
                payload = serialize_records(ids | vars(Texts.of(block["text"])))
                yield pa.record_batch({"size": [block.nbytes], "parcel": [payload]})

        blocks = texts.mapInArrow(serialize_blocks, "size long, parcel binary")
        blocks = blocks.withColumn("block", F.monotonically_increasing_id())
        blocks, metrics = checkpoint_with_metrics(blocks, size=F.sum("size"))
        self.size = metrics["size"]
        self.exchange = Exchange(
            get_shard_count(self.size, _BLOCKS_PER_TASK * _BLOCK_BYTES)
        )
        self.blocks = blocks.select(
            "block", "parcel", hash_shard(self.exchange.shards, "block")
        )

    def grouped(self) -> GroupedData:
        return group_by_shard(self.blocks, self.exchange.shards)


def _decompress_block(stored: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    order, is_null, data, offsets = deserialize_payloads(stored).values()
    columns = [
        pa.array(order, mask=is_null),
        order,
        arrays.to_binary_array(data, offsets),
    ]
    return pa.record_batch(columns, names=["doc_id", "order", "text"])


class _AnchorScheme:
    """Anchors each window by its minimiser: its lowest k-gram hash, with k over half its length."""

    def __init__(self, length: int, hot: np.ndarray):
        self.length = length
        self.hot = np.append(np.sort(hot), np.uint64(0))
        self.core = math.ceil(length * 5 / 8)

    @property
    def spacing(self) -> float:
        """The average number of consecutive windows that share an anchor."""
        return (self.length - self.core + 2) / 2

    def runs(self, block: pa.RecordBatch) -> Records:
        """Return runs sharing an ``anchor``, with ``row``, ``start``, ``windows`` and ``is_break``."""
        parts, row_offset, byte_offset = [], 0, 0
        for batch in rebatch_by_size([block], _SLICE_BYTES):
            texts = Texts.of(batch["text"])
            runs = self._runs_of(texts)
            parts.append(
                runs
                | {
                    "row": runs["row"] + row_offset,
                    "start": runs["start"] + byte_offset,
                }
            )
            row_offset = row_offset + len(batch)
            byte_offset = byte_offset + len(texts.data)
        return concat_records(parts)

    def _runs_of(self, texts: Texts) -> Records:
        size = len(texts.data)
        packed_bytes = np.concatenate(
            [texts.octets(), np.zeros(self.length, np.uint64)]
        )
        if self.core < 8:
            packed_bytes <<= 8 * (8 - self.core)
        kgram_hashes = _fast_mix(
            _extend_windows(packed_bytes, 8, self.core, _combine_hashes)
        )
        anchors = _extend_windows(
            kgram_hashes, 1, self.length - self.core + 1, np.minimum
        )
        tail_lengths = np.minimum(np.diff(texts.offsets), self.length - 1)
        is_full_window = np.ones(size, bool)
        is_full_window[
            arrays.concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)
        ] = False

        def split_runs() -> Spans:
            return texts.cut(
                arrays.changes(anchors[:size]) | arrays.changes(is_full_window)
            )

        # Use content-defined chunking so that near-duplicates share most of their fragments.
        runs = split_runs()
        is_break = np.zeros(size, bool)
        run_anchors = arrays.mix64(anchors[runs.starts])
        is_break[runs.starts[run_anchors % _ANCHORS_PER_FRAGMENT == 0]] = True
        if (
            is_hot := self.hot[np.searchsorted(self.hot[:-1], run_anchors)]
            == run_anchors
        ).any():
            hot_windows = arrays.concat_ranges(
                runs.starts[is_hot], runs.lengths[is_hot]
            )
            last_kgram_hashes = kgram_hashes[hot_windows + self.length - self.core]
            anchors[hot_windows] = arrays.extend(
                kgram_hashes[hot_windows], last_kgram_hashes
            )
            runs = split_runs()
        run_records = {
            "row": arrays.offsets_to_row_ids(runs.offsets),
            "start": runs.starts,
            "windows": runs.lengths,
            "anchor": arrays.mix64(anchors[runs.starts]),
            "is_break": is_break[runs.starts],
        }
        return take(run_records, np.flatnonzero(is_full_window[runs.starts]))


def _extend_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    combined = _fast_mix(first)
    combined += second
    return combined


def _fast_mix(values: np.ndarray) -> np.ndarray:
    """Apply a faster but weaker bit mixer than ``arrays.mix64``."""
    mixed = values >> 29
    mixed ^= values
    mixed *= arrays.GOLDEN_GAMMA
    return mixed


def _find_hot_anchors(texts: DataFrame, length: int) -> np.ndarray:
    base_scheme = _AnchorScheme(length, np.zeros(0, np.uint64))

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, _BLOCK_BYTES):
            runs = base_scheme.runs(block)
            unique_idx, _ = arrays.group_hashes(
                arrays.extend(runs["anchor"], runs["row"])
            )
            yield pa.record_batch({"anchor": runs["anchor"][unique_idx].view(np.int64)})

    sampled_anchors = texts.sample(_HOT_SAMPLE_RATE, seed=0).mapInArrow(
        extract_anchors, "anchor long"
    )
    frequent = (
        sampled_anchors.groupBy("anchor")
        .count()
        .filter(F.col("count") >= _HOT_SAMPLE_COUNT)
    )
    hot_anchors = frequent.orderBy(F.desc("count")).limit(_MAX_HOT_ANCHORS).toArrow()
    return hot_anchors["anchor"].to_numpy().view(np.uint64)


def _extract_fragments(corpus: _Corpus, anchor_scheme: _AnchorScheme) -> DataFrame:
    """Look up the routes for each block's anchors and extract the routed windows as fragments."""
    request_exchange = Exchange(
        get_shard_count(corpus.size / anchor_scheme.spacing, _ANCHORS_PER_SHARD)
    )
    response_exchange = corpus.exchange

    def request_routes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stored in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            block = _decompress_block(stored)
            runs = anchor_scheme.runs(block)
            first_run_idx = _first_run_indices(runs["anchor"])
            unique_idx = np.flatnonzero(first_run_idx == np.arange(len(first_run_idx)))
            anchors = runs["anchor"][unique_idx]
            doc_hashes = arrays.mix64(block["order"].to_numpy())[runs["row"]]
            cross_doc_idx = np.flatnonzero(doc_hashes != doc_hashes[first_run_idx])
            np.minimum.at(
                doc_hashes, first_run_idx[cross_doc_idx], doc_hashes[cross_doc_idx]
            )
            doc_counts = np.ones(len(first_run_idx), np.int8)
            doc_counts[first_run_idx[cross_doc_idx]] = 2
            requests = {
                "tag": anchors.astype(np.int32),
                "route": (doc_hashes[unique_idx] >> 33).astype(np.int32),
                "holders": doc_counts[unique_idx],
                "run": unique_idx.astype(np.int32),
                "block": np.full(len(unique_idx), stored["block"][0].as_py()),
                "home": np.full(len(unique_idx), stored["shard"][0].as_py(), np.int32),
            }
            yield from request_exchange.pack(
                requests, arrays.scale(anchors, request_exchange.shards)
            ).to_batches()

    def assign_routes(payloads: pa.Table) -> pa.Table:
        requests = deserialize_payloads(payloads)
        first_idx, group_ids = arrays.group_hashes(arrays.mix64(requests.pop("tag")))
        routes = requests["route"][first_idx]
        np.minimum.at(routes, group_ids, requests.pop("route"))
        shared_idx = np.flatnonzero(
            (np.bincount(group_ids, requests.pop("holders")) > 1)[group_ids]
        )
        responses = take(requests, shared_idx) | {
            "route": routes[group_ids[shared_idx]]
        }
        return response_exchange.pack(responses, responses.pop("home"))

    def build_fragments(stored: pa.Table, payloads: pa.Table) -> pa.Table:
        if len(payloads) == 0:
            return pa.table({})
        block_groups = _group_rows_by_block(
            stored, pa.table(deserialize_payloads(payloads))
        )
        return pa.concat_tables(
            _extract_block_fragments(*group, anchor_scheme) for group in block_groups
        )

    responses = request_exchange.deliver(
        corpus.blocks.mapInArrow(request_routes, PAYLOAD_SCHEMA)
    ).applyInArrow(assign_routes, PAYLOAD_SCHEMA)
    return (
        corpus.grouped()
        .cogroup(response_exchange.deliver(responses))
        .applyInArrow(build_fragments, _FRAGMENT_SCHEMA)
    )


def _first_run_indices(anchors: np.ndarray) -> np.ndarray:
    """Map each run to the block's first run with that anchor, the only one to request a route."""
    first_idx, group_ids = arrays.group_hashes(anchors)
    return first_idx[group_ids]


def _extract_block_fragments(
    stored: pa.Table, responses: pa.Table, anchor_scheme: _AnchorScheme
) -> pa.Table:
    block = _decompress_block(stored)
    runs = anchor_scheme.runs(block)
    routes = np.full(len(runs["anchor"]), -1, np.int32)
    routes[responses["run"].to_numpy()] = responses["route"].to_numpy()
    routes = routes[_first_run_indices(runs["anchor"])]
    first_runs = np.flatnonzero(
        arrays.changes(routes) | arrays.changes(runs["row"]) | runs["is_break"]
    )
    n_windows = np.add.reduceat(runs["windows"], first_runs) * (routes[first_runs] >= 0)

    n_parts = -(-n_windows // _MAX_FRAGMENT_WINDOWS)
    first_runs = np.repeat(first_runs, n_parts)
    part_offsets = arrays.concat_ranges(0, n_parts) * _MAX_FRAGMENT_WINDOWS
    n_windows = np.minimum(
        np.repeat(n_windows, n_parts) - part_offsets, _MAX_FRAGMENT_WINDOWS
    )
    starts = runs["start"][first_runs] + part_offsets
    sizes = n_windows + anchor_scheme.length - 1
    content = Texts.of(block["text"]).data[arrays.concat_ranges(starts, sizes)]
    return pa.table(
        {
            "shard": pa.repeat(stored["shard"][0], len(first_runs)),
            "block": pa.repeat(stored["block"][0], len(first_runs)),
            "offset": starts,
            "order": block["order"].take(runs["row"][first_runs]),
            "route": routes[first_runs],
            "text": arrays.to_binary_array(content, arrays.lengths_to_offsets(sizes)),
        }
    )


def _find_earliest_occurrences(
    unique_fragments: DataFrame,
    length: int,
    shard_bytes: int,
    workspace_factory: Callable[[], Workspace],
) -> DataFrame:
    """Return byte ranges per unique fragment, with the earliest document containing their windows."""

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metadata = []

        def iter_symbols() -> Iterator[np.ndarray]:
            for block in rebatch_by_size(batches, _SLICE_BYTES):
                texts = Texts.of(block["text"])
                sizes = pa.array(np.diff(texts.offsets))
                metadata.append(
                    block.drop_columns(["text"]).append_column("size", sizes)
                )
                yield np.insert(texts.data + np.int32(2), texts.offsets[1:], _SEPARATOR)
            yield np.zeros(1, np.int32)

        with workspace_factory() as workspace:
            text = PagedSequence(workspace, iter_symbols())
            if metadata:
                duplicates = _find_duplicate_windows(
                    sort_suffixes(text, _ALPHABET, length), length
                )
                yield _build_match_batch(
                    pa.concat_batches(metadata), duplicates, length
                )

    unique_fragments, metrics = checkpoint_with_metrics(
        unique_fragments, size=F.sum(F.length("text"))
    )
    n_shards = get_shard_count(metrics["size"], shard_bytes)
    partitioned = unique_fragments.repartitionById(
        n_shards, hash_shard(n_shards, "route")
    )
    matches = partitioned.sortWithinPartitions("first").mapInArrow(
        match_partition, _MATCH_SCHEMA
    )
    return matches.coalesce(get_task_count(unique_fragments.sparkSession, n_shards))


def _find_duplicate_windows(
    suffixes: PagedSequence, length: int
) -> Iterator[np.ndarray]:
    """Return (leftmost position, duplicate position) for each duplicate window, in text order."""

    def iter_leftmost_positions() -> Iterator[np.ndarray]:
        carry = np.zeros(1, np.int32)
        for positions, lcp in (block.T for block in suffixes):
            group_starts = np.flatnonzero(np.append(True, lcp < length))
            leftmost = np.minimum.reduceat(np.append(carry, positions), group_starts)
            carry = leftmost[-1:]
            yield leftmost[:-1]
        yield carry

    def iter_duplicates() -> Iterator[np.ndarray]:
        reader = LookaheadReader(
            PagedSequence(suffixes.workspace, iter_leftmost_positions())
        )
        for positions, lcp in (block.T for block in suffixes):
            group_ids = np.cumsum(lcp < length)
            leftmost = reader.peek(group_ids[-1] + 1)[group_ids]
            reader.read(group_ids[-1])
            yield records(leftmost, positions)[leftmost < positions]

    return sort(suffixes.workspace, iter_duplicates())


def _build_match_batch(
    metadata: pa.RecordBatch, duplicates: Iterable[np.ndarray], length: int
) -> pa.RecordBatch:
    """Build each fragment's runs: a full-length run for its first document, plus earlier matches."""
    sizes = metadata["size"].to_numpy()
    first_doc = metadata["first"].to_numpy()
    offsets = arrays.lengths_to_offsets(sizes + 1)
    runs = [(np.arange(len(metadata)), np.zeros_like(sizes), sizes, first_doc)]
    for block in duplicates:
        source_idx, fragment_idx = (
            np.searchsorted(offsets, column, "right") - 1 for column in block.T
        )
        starts = block[:, 1] - offsets[fragment_idx]
        earliest = first_doc[source_idx]
        is_valid = (starts + length <= sizes[fragment_idx]) & (
            earliest < first_doc[fragment_idx]
        )
        fragment_idx = fragment_idx[is_valid]
        starts = starts[is_valid]
        earliest = earliest[is_valid]
        has_gap = arrays.changes(block[is_valid, 1] - np.arange(len(starts)))
        first_idx = np.flatnonzero(has_gap | arrays.changes(earliest))
        stops = starts[first_idx] + np.diff(first_idx, append=len(starts)) + length - 1
        runs.append(
            (fragment_idx[first_idx], starts[first_idx], stops, earliest[first_idx])
        )
    fragment_idx, starts, stops, earliest = map(np.concatenate, zip(*runs))
    fields = {"start": np.int32(starts), "stop": np.int32(stops), "earliest": earliest}
    sorted_runs = (
        pa.record_batch(fields)
        .take(np.argsort(fragment_idx, kind="stable"))
        .to_struct_array()
    )
    run_lists = arrays.to_list_array(
        sorted_runs, arrays.lengths_to_offsets(np.bincount(fragment_idx))
    )
    return metadata.select(["digest", "uses"]).append_column("runs", run_lists)


def _remove_byte_ranges(stored: pa.Table, repeated: pa.Table) -> pa.Table:
    """Merge overlapping byte ranges, remove them from each block and return the result rows."""
    results = []
    for stored_block, ranges in _group_rows_by_block(stored, repeated):
        block = _decompress_block(stored_block)
        texts = Texts.of(block["text"])
        starts, stops = (np.sort(ranges[name].to_numpy()) for name in ("start", "stop"))
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        is_range_start = arrays.changes(rows) | (starts > np.roll(stops, 1))
        rows = rows[is_range_start]
        starts = starts[is_range_start]
        stops = stops[np.roll(is_range_start, -1)]
        range_offsets = np.searchsorted(rows, np.arange(len(block) + 1))
        deduped_offsets = (
            texts.offsets - arrays.lengths_to_offsets(stops - starts)[range_offsets]
        )
        deduped_data = np.delete(
            texts.data, arrays.concat_ranges(starts, stops - starts)
        )
        doc_ranges = {
            "start": starts - texts.offsets[rows],
            "stop": stops - texts.offsets[rows],
        }
        result = {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(texts.offsets),
            "kept": arrays.to_binary_array(deduped_data, deduped_offsets),
            "removed": arrays.to_list_array(
                pa.record_batch(doc_ranges).to_struct_array(), range_offsets
            ),
        }
        results.append(pa.table(result))
    return pa.concat_tables(results)


def _group_rows_by_block(
    stored: pa.Table, rows: pa.Table
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield each stored block with the rows that match its block id."""
    for i, block_id in enumerate(stored["block"]):
        yield stored[i : i + 1], rows.filter(pc.equal(rows["block"], block_id))
