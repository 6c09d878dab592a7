"""A distributed n-gram language model with Katz backoff (Katz, 1987), built on Spark shuffles.

Small counts get Good-Turing discounting. The discounted mass of a context is redistributed to the
words not seen in it, in proportion to their lower-order probability, using a backoff weight that
makes the distribution sum to exactly one. The discounted unigram mass is split evenly among an
assumed ``vocabulary + 1`` out-of-vocabulary words, so that gibberish does not score as likely text.

N-grams are not pruned, and only counts are stored: weights are computed when a partition is read.
The highest-order n-grams are partitioned by the last word of their context, which their suffixes
share. Those suffixes therefore need no separate table, and backoff is local to the partition.

A very frequent word would cause partition skew, so its partition key is extended with preceding
words as needed. If the whole context is hot, n-grams are partitioned by their own hash. Only those
n-grams, which include all unigrams, have lower-order tables, whose counts are replicated to the
partitions that need them (the ``loans`` table). Only the statistics of hot word sequences, at most
a million, are collected and broadcast. Any partition can therefore look up a hot n-gram, so its
tokens are also spread across partitions.

Text is tokenized on ASCII whitespace, with A to Z lowercased. One boundary token is appended, and
also pads the context of a text's first words. A word is encoded as its 64-bit hash or, if it is
among the 65,535 most common in a sample, as its frequency rank, which is far more compact.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.llm import arrays
from swipelake.llm.frames import (
    KeyedRows,
    group_by_shard,
    shuffle_cleanup,
    get_shard_count,
    store,
    text_or_empty,
)
from swipelake.llm.parcels import (
    PAYLOAD_SCHEMA,
    Exchange,
    Records,
    build_payload_row,
    concat_records,
    take,
    deserialize_payloads,
)
from swipelake.llm.texts import Texts, rebatch_by_size, lower_case
from swipelake.session import shared_folder, short_lived_stages, stage
from swipelake.sources import files

# Counts above this threshold are considered reliable and are not discounted.
LARGEST_DISCOUNTED = 5
# Additive smoothing pseudocount for the unigram baseline.
BASELINE_PRIOR = 0.1

_BLOCK_BYTES = 5 << 20
_SLICE_BYTES = 1 << 19
_MAX_HOT_SEQUENCES = 1_000_000
_HOT_SAMPLE_COUNT = 3000
_MAX_RANK = 2**16 - 1
_BOUNDARY = np.uint64(2**64 - 1)
_NUM_COUNT_CLASSES = LARGEST_DISCOUNTED + 3
# Fixed-point scale for log probabilities, so that their sums do not depend on summation order.
_COST_SCALE = 2.0**36
_SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
# A wave of up to this many shards needs no relay shuffle, which would store records on disk twice.
_WAVE_FAN_OUT = 1024

# A step with multiple consumers tags each output message with a topic.
_TOPIC_SCHEMA = f"{PAYLOAD_SCHEMA}, topic string"
# Histogram kinds for a hot sequence: the n-grams it is the context of, their suffixes, or itself.
_FOLLOWERS, _SUFFIXES, _ITSELF = range(3)
_HISTOGRAM_KEYS = ("kind", "size", "number", "context", "count_class")


@dataclass(frozen=True)
class NgramLayout:
    """Partitioning and encoding of the n-gram tables.

    ``common`` holds the hashes of the rank-encoded words, and ``hot`` those of the hot word
    sequences, including the empty sequence.
    """

    exchange: Exchange
    common: np.ndarray
    hot: np.ndarray


@dataclass(frozen=True)
class HotNgramStats:
    """Statistics for one n-gram order: ``discounts`` indexed by count, the rest by hot sequence.

    A sequence has a count, divisor and backoff weight as a context, and a probability as an n-gram.
    """

    discounts: np.ndarray
    counts: np.ndarray
    divisors: np.ndarray
    backoffs: np.ndarray
    probabilities: np.ndarray


@dataclass(frozen=True)
class KatzModel:
    """A model stored under ``root``, trained on ``tokens`` tokens (``vocabulary`` distinct)."""

    root: str
    layout: NgramLayout
    levels: list[HotNgramStats]
    tokens: int
    vocabulary: int

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "KatzModel":
        """Load the model that ``train_katz`` saved under ``root``."""
        metadata = json.loads(files.read_text(spark, f"{root}/model.json"))
        hashes = (np.array(metadata[name], np.uint64) for name in ("common", "hot"))
        layout = NgramLayout(Exchange(metadata["shards"]), *hashes)
        levels = [HotNgramStats(*map(np.array, level)) for level in metadata["levels"]]
        return cls(root, layout, levels, metadata["tokens"], metadata["vocabulary"])


def train_katz(
    docs: DataFrame, order: int = 2, root: str | None = None, shard_bytes: int = 5 << 20
) -> KatzModel:
    """Count the n-grams in each document's full text and save a model of ``order`` two or more.

    ``root`` is a new folder on shared storage; if omitted, the model lasts until the application
    ends. One partition is created per ``shard_bytes`` of text. Null text is treated as empty,
    duplicate rows are all counted, and other columns are ignored. A model trained on no rows gives
    every text a score of 0.
    """
    if order < 2:
        raise ValueError("A backoff model needs an order of at least 2.")
    spark = docs.sparkSession
    texts = docs.select(text_or_empty())
    root = root or files.create_app_temp_folder(spark, f"{shared_folder(spark)}/models")
    layout = _plan_layout(texts, order, shard_bytes)
    with shuffle_cleanup(spark), short_lived_stages(spark):
        for wave in _plan_waves(layout, fewest=1):
            table, mode = _count(texts, order, layout, wave), (
                "append" if wave.first else "error"
            )
            table.write.parquet(f"{root}/{order}-grams", mode, compression="none")
        messages = stage(
            _extract_suffix_counts(_read(spark, f"{root}/{order}-grams"), layout),
            "none",
        )
        for size in range(order - 1, 0, -1):
            merged = stage(
                _merge_suffix_counts(
                    _filter_by_topic(messages, f"{size}-grams"), layout
                ),
                "none",
            )
            _filter_by_topic(merged, "table").write.parquet(
                f"{root}/{size}-grams", compression="none"
            )
            messages = messages.union(merged)
        replicas = layout.exchange.deliver(
            _filter_by_topic(messages, "loans")
        ).applyInArrow(_merge_messages, PAYLOAD_SCHEMA)
        replicas.write.parquet(f"{root}/loans", compression="none")
        histograms = _collect_histograms(_filter_by_topic(messages, "tallies"))
    unigrams = _filter_histograms(histograms, _FOLLOWERS, 1)
    levels = _compute_hot_stats(histograms, order, layout)
    metadata = {
        "shards": layout.exchange.shards,
        "levels": [
            [values.tolist() for values in vars(level).values()] for level in levels
        ],
        "common": layout.common.tolist(),
        "hot": layout.hot.tolist(),
        "tokens": int(unigrams["tokens"].sum()),
        "vocabulary": int(unigrams["ngrams"].sum()),
    }
    files.write_text(spark, f"{root}/model.json", json.dumps(metadata))
    return KatzModel.load(spark, root)


def score_katz(docs: DataFrame, model: KatzModel, waves: int = 3) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text. Each token is looked up in the
    highest-order table. On a miss, the context's backoff weight is applied and the lookup repeats
    without the first word. ``base_score`` comes from a unigram model with additive smoothing. To
    reduce disk usage, the highest-order table is queried in at least ``waves`` batches of shards.

    Null or empty text counts as one boundary token. Duplicate rows and rows with null ids each
    produce an output row, other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    keyed_df = KeyedRows(docs.select("doc_id", "text")).rows
    layout, order = model.layout, len(model.levels)
    reply_exchange = Exchange(get_shard_count(layout.exchange.shards, 4))

    def build_requests(wave: _Wave, block: pa.RecordBatch) -> Records:
        grams, offsets = _Grams.of_texts(block, order, layout)
        keys = np.repeat(block["row_key"].to_numpy(), np.diff(offsets))
        wave_rows, shards = wave.select(grams.shards_to_ask(layout, keys))
        return grams.take(wave_rows).records(row_key=keys[wave_rows], shard=shards)

    def sum_by_row_key(parcels: pa.Table) -> Records:
        partial_sums = deserialize_payloads(parcels)
        first_rows, group_ids = arrays.group_hashes(
            arrays.mix64(partial_sums["row_key"])
        )
        totals = {name: _sum_by(group_ids, partial_sums[name]) for name in _SUM_COLUMNS}
        return {"row_key": partial_sums["row_key"].take(first_rows), **totals}

    def aggregate_replies(parcels: pa.Table) -> pa.Table:
        return _with_topic(
            "sums",
            build_payload_row(parcels["shard"][0].as_py(), sum_by_row_key(parcels)),
        )

    def look_up(tokens: DataFrame, size: int, wave: _Wave) -> DataFrame:
        # With many shards there is nearly one reply per token, so store only the per-row sums.
        with shuffle_cleanup(spark), short_lived_stages(spark):
            lookups = stage(
                _look_up_ngrams(tokens, model, size, wave, reply_exchange), "none"
            )
            sums = reply_exchange.deliver(
                _filter_by_topic(lookups, "replies")
            ).applyInArrow(aggregate_replies, _TOPIC_SCHEMA)
            return store(sums.union(lookups.filter(F.col("topic") != "replies")))

    texts = keyed_df.select("row_key", text_or_empty("row.text"))
    wave_results = []
    for wave in _plan_waves(layout, waves):
        wave_results.append(
            look_up(
                _build_wave_messages(
                    texts, partial(build_requests, wave), layout, wave
                ),
                order,
                wave,
            )
        )
    results = reduce(DataFrame.union, wave_results)
    for size in range(order - 1, 0, -1):
        backoff_requests = _filter_by_topic(results, f"{size}-grams")
        results = results.union(
            look_up(backoff_requests, size, _Wave(0, layout.exchange))
        )

    schema = ", ".join(["row_key long", *(f"{name} double" for name in _SUM_COLUMNS)])
    grouped_sums = group_by_shard(
        _filter_by_topic(results, "sums"), reply_exchange.shards
    )
    scores = grouped_sums.applyInArrow(
        lambda parcels: pa.table(sum_by_row_key(parcels)), schema
    )
    return scores.join(keyed_df.select("row_key", "row.doc_id"), "row_key").select(
        "doc_id",
        *(F.col(name).cast("long") for name in ("n_tokens", "n_known")),
        *(
            ((0 - F.col(name)) / _COST_SCALE).alias(name)
            for name in ("base_score", "score")
        ),
    )


def good_turing_discounts(ngrams_by_count: np.ndarray) -> np.ndarray:
    """Return the amount to subtract from each count, given the number of n-grams with that count.

    The last entry covers all higher counts. A count is left undiscounted if the frequencies are
    too irregular to give a valid discount.
    """
    counts = np.arange(1, LARGEST_DISCOUNTED + 1)
    tokens = np.arange(_NUM_COUNT_CLASSES) * ngrams_by_count
    with np.errstate(all="ignore"):
        cutoff_ratio = tokens[LARGEST_DISCOUNTED + 1] / tokens[1]
        ratios = (tokens[counts + 1] / tokens[counts] - cutoff_ratio) / (
            1 - cutoff_ratio
        )
    discounts = np.zeros(_NUM_COUNT_CLASSES)
    discounts[counts] = counts * (1 - np.where((ratios > 0) & (ratios < 1), ratios, 1))
    return discounts


@dataclass(frozen=True)
class _Grams:
    """Columnar n-grams: word hashes and 1-based ranks (zero if unranked) for each position."""

    hashes: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def of_texts(
        cls, block: pa.RecordBatch, size: int, layout: NgramLayout
    ) -> tuple["_Grams", np.ndarray]:
        """Return the n-gram ending at each token, and the token offsets of the texts."""
        hashes, counts = [], []
        for batch in rebatch_by_size([block], _SLICE_BYTES):
            texts = lower_case(Texts.of(batch["text"]))
            words = texts.words()
            hashes.append(np.insert(texts.hashes(words), words.offsets[1:], _BOUNDARY))
            counts.append(words.counts + 1)
        tokens = np.concatenate(hashes)
        offsets = arrays.lengths_to_offsets(np.concatenate(counts))
        grams = cls(
            [tokens],
            [(arrays.find_indices(tokens, layout.common) + 1).astype(np.uint16)],
        )
        for columns in (grams.hashes, grams.ranks):
            while len(columns) < size:
                columns.insert(0, np.roll(columns[0], 1))
                columns[0][offsets[:-1]] = columns[-1][-1]
        return grams, offsets

    @classmethod
    def of_records(cls, records: Records, layout: NgramLayout) -> "_Grams":
        size = sum(name.startswith("rank_") for name in records)
        ranks = [records.pop(f"rank_{position}") for position in range(size)]
        hashes = [records.pop(f"rare_{position}") for position in range(size)]
        for word_hashes, word_ranks in zip(hashes, ranks):
            word_hashes |= np.insert(layout.common, 0, 0).take(word_ranks)
        return cls(hashes, ranks)

    def records(self, **values: np.ndarray) -> Records:
        for position, (hashes, ranks) in enumerate(zip(self.hashes, self.ranks)):
            values |= {
                f"rank_{position}": ranks,
                f"rare_{position}": hashes * (ranks == 0),
            }
        return values

    def key(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Hash words ``start:stop`` of each n-gram. An empty slice hashes to zero."""
        return reduce(
            arrays.extend, self.hashes[start:stop] or [np.zeros_like(self.hashes[0])]
        )

    def take(self, rows: np.ndarray, start: int = 0) -> "_Grams":
        fields = (self.hashes, self.ranks)
        return _Grams(
            *([column.take(rows) for column in field[start:]] for field in fields)
        )

    def merged(
        self, counts: np.ndarray | None = None
    ) -> tuple["_Grams", np.ndarray, np.ndarray]:
        """Return the distinct n-grams sorted by key, their counts, and each row's group id."""
        first_rows, group_ids = arrays.group_hashes(self.key())
        return (
            self.take(first_rows),
            np.bincount(group_ids, counts).astype(np.int64),
            group_ids,
        )

    def homes(self, layout: NgramLayout) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's shard and its context's index in ``layout.hot`` (-1 if not hot).

        The partition key is the shortest non-hot suffix of the context, or else the n-gram itself.
        """
        grams, rows = self, np.arange(len(self.hashes[0]))
        keys = np.zeros(len(rows), np.uint64)
        hot_ids = np.zeros(len(rows), np.int32)
        for start in reversed(range(len(self.hashes) - 1)):
            keys[rows] = suffix_keys = grams.key(start, -1)
            hot_ids = arrays.find_indices(suffix_keys, layout.hot)
            hot_rows = np.flatnonzero(hot_ids >= 0)
            grams = grams.take(hot_rows)
            rows = rows.take(hot_rows)
            hot_ids = hot_ids.take(hot_rows)
        contexts = np.full(len(keys), -1, np.int32)
        keys[rows], contexts[rows] = grams.key(), hot_ids
        return arrays.scale(keys, layout.exchange.shards), contexts

    def shards_to_ask(self, layout: NgramLayout, row_keys: np.ndarray) -> np.ndarray:
        """Return the shard storing each n-gram or, for a hot n-gram, one chosen by row key."""
        shards, contexts = self.homes(layout)
        hot_rows = np.flatnonzero(contexts >= 0)
        hot_rows = hot_rows[
            arrays.find_indices(self.take(hot_rows).key(), layout.hot) >= 0
        ]
        shards[hot_rows] = arrays.scale(
            arrays.mix64(row_keys[hot_rows]), layout.exchange.shards
        )
        return shards


class _Wave(NamedTuple):
    """A range of shards starting at ``first``, renumbered from zero in ``exchange``."""

    first: int
    exchange: Exchange

    def select(self, shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows in this wave, and their wave-relative shard ids."""
        wave_rows = np.flatnonzero(
            (shards >= self.first) & (shards < self.first + self.exchange.shards)
        )
        return wave_rows, (shards.take(wave_rows) - self.first).astype(np.int32)


class _NgramLevel(NamedTuple):
    """A partition's n-grams of one order, with the indices of their hot ``contexts``.

    ``cold`` lists the rows with a non-hot context; ``suffixes`` maps them to rows of the next level.
    """

    grams: _Grams
    counts: np.ndarray
    contexts: np.ndarray
    cold: np.ndarray
    suffixes: np.ndarray


class _LevelWeights(NamedTuple):
    """A level's n-gram probabilities, and the counts and backoff weights of its cold contexts."""

    keys: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray
    backoffs: np.ndarray


def _plan_waves(layout: NgramLayout, fewest: int) -> list[_Wave]:
    """Plan up to ``3 * fewest`` waves, enough to avoid a relay shuffle or offset its disk usage."""
    shards = layout.exchange.shards
    wave_size = get_shard_count(
        shards, min(max(fewest, get_shard_count(shards, _WAVE_FAN_OUT)), 3 * fewest)
    )
    starts = range(0, shards, wave_size)
    return [
        _Wave(start, Exchange(min(wave_size, shards - start), _WAVE_FAN_OUT))
        for start in starts
    ]


def _map_blocks(
    texts: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    blocks: int = 1,
) -> DataFrame:
    def process_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, blocks * _BLOCK_BYTES):
            yield from transform(block).to_batches()

    return texts.mapInArrow(process_blocks, schema)


def _build_wave_messages(
    texts: DataFrame,
    build_records: Callable[[pa.RecordBatch], Records],
    layout: NgramLayout,
    wave: _Wave,
) -> DataFrame:
    """Build a wave's shuffle messages. Smaller waves combine more blocks into each message."""

    def pack(blocks: pa.RecordBatch) -> pa.Table:
        records = concat_records(
            map(build_records, rebatch_by_size([blocks], _BLOCK_BYTES))
        )
        return wave.exchange.pack(records, records.pop("shard"))

    return _map_blocks(
        texts,
        pack,
        PAYLOAD_SCHEMA,
        round(layout.exchange.shards / wave.exchange.shards),
    )


def _plan_layout(texts: DataFrame, order: int, shard_bytes: int) -> NgramLayout:
    """Sample the texts to find common words, and hot sequences that would fill a quarter shard.

    These affect only the encoding and partitioning of n-grams, never their counts.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    base_layout = NgramLayout(
        Exchange(get_shard_count(total_bytes, shard_bytes)),
        *np.zeros((2, 0), np.uint64),
    )
    hot_threshold = shard_bytes / 24
    sample_rate = min(1.0, _HOT_SAMPLE_COUNT / hot_threshold)

    def count_sequences(block: pa.RecordBatch) -> pa.Table:
        grams = _Grams.of_texts(block, order, base_layout)[0]
        tables = []
        contexts = (grams.key(-1 - length, -1) for length in range(1, order))
        for length, hashes in enumerate([*contexts, grams.key()], start=1):
            keys, counts = np.unique(hashes.view(np.int64), return_counts=True)
            lengths = np.full_like(keys, length)
            tables.append(pa.table({"key": keys, "words": lengths, "count": counts}))
        return pa.concat_tables(tables)

    sampled = _map_blocks(
        texts.sample(sample_rate, seed=0),
        count_sequences,
        "key long, words long, count long",
    )
    counts = sampled.groupBy("key", "words").agg(F.sum("count").alias("count"))
    is_common = (F.col("words") == 1) & (F.col("count") > 1)
    frequent = counts.filter(
        is_common | (F.col("count") >= hot_threshold * sample_rate)
    )
    top_sequences = (
        frequent.orderBy(F.desc("count"), "words", "key")
        .limit(_MAX_HOT_SEQUENCES)
        .toArrow()
    )
    keys, lengths, counts = (
        column.to_numpy().view(np.uint64) for column in top_sequences.columns
    )
    hot_keys = np.insert(keys[counts >= hot_threshold * sample_rate], 0, 0)
    return NgramLayout(base_layout.exchange, keys[lengths == 1][:_MAX_RANK], hot_keys)


def _count(texts: DataFrame, order: int, layout: NgramLayout, wave: _Wave) -> DataFrame:
    """Count the highest-order n-grams in a wave and return them as encoded partitions."""

    def count_block(block: pa.RecordBatch) -> Records:
        grams, _ = _Grams.of_texts(block, order, layout)
        wave_rows, shards = wave.select(grams.homes(layout)[0])
        first_rows, group_ids = arrays.group_hashes(grams.key().take(wave_rows))
        counts = _downcast_counts(np.bincount(group_ids))
        return grams.take(wave_rows.take(first_rows)).records(
            count=counts, shard=shards.take(first_rows)
        )

    def merge_counts(parcels: pa.Table) -> pa.Table:
        records = deserialize_payloads(parcels)
        grams, counts, _ = _Grams.of_records(records, layout).merged(records["count"])
        return _encode_partition(
            wave.first + parcels["shard"][0].as_py(), grams, counts
        )

    partial_counts = _build_wave_messages(texts, count_block, layout, wave)
    return wave.exchange.deliver(partial_counts).applyInArrow(
        merge_counts, PAYLOAD_SCHEMA
    )


def _encode_partition(shard: int, grams: _Grams, counts: np.ndarray) -> pa.Table:
    """Encode a partition, sorted roughly by context, zeroing consecutive repeats of context words."""
    last_words = arrays.mix64(grams.key(-2, -1))
    contexts = arrays.mix64(grams.key(0, -1))
    sort_order = arrays.argsort_hashes(last_words >> 42 << 42 | contexts >> 44 << 22)
    grams = grams.take(sort_order)
    for hashes, ranks in zip(grams.hashes[:-1], grams.ranks):
        is_new = arrays.changes(hashes)
        hashes *= is_new
        ranks *= is_new
    return build_payload_row(
        shard, grams.records(count=_downcast_counts(counts).take(sort_order))
    )


def _open(
    partition: pa.Table | pa.RecordBatch, layout: NgramLayout
) -> tuple[_Grams, np.ndarray]:
    """Decode the n-grams and counts encoded by ``_encode_partition``."""
    records = deserialize_payloads(partition)
    grams = _Grams.of_records(records, layout)
    for hashes, ranks in zip(grams.hashes[:-1], grams.ranks):
        fill_indices = np.maximum.accumulate(np.arange(len(hashes)) * (hashes != 0))
        hashes[:], ranks[:] = hashes.take(fill_indices), ranks.take(fill_indices)
    return grams, records["count"].astype(np.int64)


def _expand_levels(
    grams: _Grams, counts: np.ndarray, layout: NgramLayout
) -> list[_NgramLevel]:
    """Return a partition's n-grams followed by each lower order, down to unigrams.

    A lower-order n-gram with a hot context also occurs in other partitions, so its count is partial.
    """
    contexts = grams.homes(layout)[1]
    cold_rows = np.flatnonzero(contexts < 0)
    if len(grams.hashes) == 1:
        return [_NgramLevel(grams, counts, contexts, cold_rows, cold_rows)]
    *lower_order, suffixes = grams.take(cold_rows, start=1).merged(
        counts.take(cold_rows)
    )
    return [
        _NgramLevel(grams, counts, contexts, cold_rows, suffixes),
        *_expand_levels(*lower_order, layout),
    ]


def _emit_lower_order_counts(
    shard: int, levels: list[_NgramLevel], layout: NgramLayout
) -> Iterator[pa.Table]:
    """Yield a partition's histograms and its partial counts for the lower-order tables.

    Each partial count identifies either the hot context (``parent``) whose backoff depends on the
    total count, or the shard (``borrower``) that needs the total and its position there (``place``).
    """

    def pack_counts(
        grams: _Grams, counts: np.ndarray, **routing: np.ndarray | int
    ) -> pa.Table:
        names = ("parent", "borrower", "place")
        routing = {
            name: np.full(len(counts), routing.get(name, -1), np.int32)
            for name in names
        }
        records = grams.records(count=_downcast_counts(counts), **routing)
        shards = arrays.scale(grams.key(), layout.exchange.shards)
        return _with_topic(
            f"{len(grams.hashes)}-grams", layout.exchange.pack(records, shards)
        )

    grams, counts, contexts, *_ = levels[0]
    size = len(levels)
    hot_rows = np.flatnonzero(contexts >= 0)
    sequence_ids = arrays.find_indices(grams.take(hot_rows).key(), layout.hot)
    yield _build_histogram(_FOLLOWERS, size, contexts, contexts, counts)
    yield _build_histogram(
        _ITSELF, size, sequence_ids, contexts[hot_rows], counts[hot_rows]
    )
    if size > 1:
        yield pack_counts(
            grams.take(hot_rows, start=1), counts[hot_rows], parent=contexts[hot_rows]
        )
    for grams, counts, contexts, cold_rows, _ in levels[1:]:
        hot_rows = np.flatnonzero(contexts >= 0)
        yield _build_histogram(
            _FOLLOWERS,
            len(grams.hashes),
            contexts[cold_rows],
            contexts[cold_rows],
            counts[cold_rows],
        )
        yield pack_counts(
            grams.take(hot_rows),
            counts[hot_rows],
            borrower=shard,
            place=np.arange(len(hot_rows)),
        )


def _extract_suffix_counts(table: DataFrame, layout: NgramLayout) -> DataFrame:
    """Extract histograms and partial suffix counts from every highest-order partition."""

    def process_partitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partition in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            levels = _expand_levels(*_open(partition, layout), layout)
            for messages in _emit_lower_order_counts(
                partition["shard"][0].as_py(), levels, layout
            ):
                yield from messages.to_batches()

    return table.mapInArrow(process_partitions, _TOPIC_SCHEMA)


def _merge_suffix_counts(partial_counts: DataFrame, layout: NgramLayout) -> DataFrame:
    """Merge partial counts into a lower-order table.

    Also emits the totals to replicate, the histograms, and the partial counts for lower orders.
    """

    def merge_counts(parcels: pa.Table) -> pa.Table:
        shard = parcels["shard"][0].as_py()
        records = deserialize_payloads(parcels)
        grams, counts, group_ids = _Grams.of_records(records, layout).merged(
            records["count"]
        )
        levels = _expand_levels(grams, counts, layout)
        replica_rows = np.flatnonzero(records["borrower"] >= 0)
        size, contexts = len(levels), levels[0].contexts
        replicas = {
            "place": records["place"][replica_rows],
            "count": _downcast_counts(counts[group_ids[replica_rows]]),
        }
        replicas["size"] = _downcast_counts(np.full(len(replica_rows), size))
        return pa.concat_tables(
            [
                _with_topic("table", _encode_partition(shard, grams, counts)),
                _with_topic(
                    "loans",
                    layout.exchange.pack(replicas, records["borrower"][replica_rows]),
                ),
                _build_histogram(
                    _SUFFIXES,
                    size + 1,
                    records["parent"],
                    contexts[group_ids],
                    counts[group_ids],
                ),
                *_emit_lower_order_counts(shard, levels, layout),
            ]
        )

    return layout.exchange.deliver(partial_counts).applyInArrow(
        merge_counts, _TOPIC_SCHEMA
    )


def _build_histogram(
    kind: int,
    size: int,
    sequence_ids: np.ndarray,
    contexts: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Count n-grams and tokens by count class and hot sequence index (-1 for all others)."""
    bins = (sequence_ids + 1) * _NUM_COUNT_CLASSES + np.minimum(
        counts, _NUM_COUNT_CLASSES - 1
    )
    ngrams = np.bincount(bins)
    nonempty_bins = np.flatnonzero(ngrams)
    context_by_bin = np.zeros_like(ngrams)
    context_by_bin[bins] = contexts * (sequence_ids >= 0)
    histogram = {
        "kind": np.full_like(nonempty_bins, kind),
        "size": np.full_like(nonempty_bins, size),
        "number": nonempty_bins // _NUM_COUNT_CLASSES - 1,
        "context": context_by_bin[nonempty_bins],
        "count_class": nonempty_bins % _NUM_COUNT_CLASSES,
        "ngrams": ngrams[nonempty_bins],
        "tokens": np.bincount(bins, counts)[nonempty_bins].astype(np.int64),
    }
    return _with_topic("tallies", build_payload_row(0, histogram))


def _collect_histograms(parcels: DataFrame) -> Records:
    def deserialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(deserialize_payloads(batch))

    names = (*_HISTOGRAM_KEYS, "ngrams", "tokens")
    histograms = parcels.mapInArrow(
        deserialize_batches, ", ".join(f"{name} long" for name in names)
    )
    totals = (
        histograms.groupBy(*_HISTOGRAM_KEYS)
        .sum("ngrams", "tokens")
        .toDF(*names)
        .toArrow()
    )
    totals = totals.sort_by([(name, "ascending") for name in _HISTOGRAM_KEYS])
    return {name: totals[name].to_numpy() for name in names}


def _filter_histograms(histograms: Records, kind: int, size: int) -> Records:
    return take(
        histograms,
        np.flatnonzero((histograms["kind"] == kind) & (histograms["size"] == size)),
    )


def _normalise(
    counts: np.ndarray, discount_totals: np.ndarray, lower_order_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's divisor for discounted counts, and its backoff weight.

    A context with no discounted mass gets one extra unseen token, so no word has zero probability.
    """
    pseudocount = discount_totals == 0
    return counts + pseudocount, (discount_totals + pseudocount) / (
        counts + pseudocount
    ) / np.maximum(1 - lower_order_mass, 1e-15)


def _compute_hot_stats(
    histograms: Records, order: int, layout: NgramLayout
) -> list[HotNgramStats]:
    """Compute the hot sequence statistics for each n-gram order, starting with unigrams."""

    def sum_by_sequence(rows: Records, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows["number"] + 1, values, len(layout.hot) + 1)[1:].astype(
            float
        )

    def sum_probabilities(
        rows: Records, discounts: np.ndarray, divisors: np.ndarray
    ) -> np.ndarray:
        discounted_counts = (
            rows["tokens"] - rows["ngrams"] * discounts[rows["count_class"]]
        )
        return sum_by_sequence(rows, discounted_counts / divisors[rows["context"]])

    # Unigrams have no suffixes, so their lower-order discounts and divisors can be empty.
    levels, discounts, divisors = [], np.zeros(0), np.zeros(0)
    for size in range(1, order + 1):
        lower_order_mass = sum_probabilities(
            _filter_histograms(histograms, _SUFFIXES, size), discounts, divisors
        )
        observed = _filter_histograms(histograms, _FOLLOWERS, size)
        classes = observed["count_class"]
        counts = sum_by_sequence(observed, observed["tokens"])
        discounts = good_turing_discounts(
            np.bincount(classes, observed["ngrams"], _NUM_COUNT_CLASSES)
        )
        discount_totals = sum_by_sequence(
            observed, observed["ngrams"] * discounts[classes]
        )
        divisors, backoffs = _normalise(counts, discount_totals, lower_order_mass)
        probabilities = sum_probabilities(
            _filter_histograms(histograms, _ITSELF, size), discounts, divisors
        )
        levels.append(
            HotNgramStats(discounts, counts, divisors, backoffs, probabilities)
        )
    return levels


def _compute_weights(
    partition: pa.Table, hot_stats: list[HotNgramStats], layout: NgramLayout
) -> list[_LevelWeights]:
    """Compute each order's weights from a partition's own and replicated counts, unigrams first."""
    table, replica_payloads = (
        partition.filter(pc.equal(partition["topic"], topic))
        for topic in ("table", "loans")
    )
    if len(table) == 0:
        empty_grams = _Grams(
            *([np.zeros(0, dtype)] * len(hot_stats) for dtype in (np.uint64, np.uint16))
        )
        table = _encode_partition(0, empty_grams, np.zeros(0, np.int64))
    levels = _expand_levels(*_open(table, layout), layout)
    replicas = replica_payloads and deserialize_payloads(replica_payloads)
    weights, probabilities = [], np.zeros(0)
    for length, level_stats in enumerate(hot_stats, start=1):
        grams, counts, hot_contexts, cold_rows, suffixes = levels.pop()
        if replicas:
            in_level = replicas["size"] == length
            hot_rows = np.flatnonzero(hot_contexts >= 0)
            counts[hot_rows[replicas["place"][in_level]]] = replicas["count"][in_level]
        discounts = level_stats.discounts.take(counts, mode="clip")
        contexts = grams.key(0, -1).take(cold_rows)
        first_rows, group_ids = arrays.group_hashes(contexts)
        values = (
            counts.take(cold_rows),
            discounts.take(cold_rows),
            probabilities.take(suffixes),
        )
        sums = [np.bincount(group_ids, column) for column in values]
        (cold_divisors, backoffs), divisors = _normalise(
            *sums
        ), level_stats.divisors.take(hot_contexts)
        divisors[cold_rows] = cold_divisors.take(group_ids)
        probabilities = (counts - discounts) / divisors
        weights.append(
            _LevelWeights(
                grams.key(), probabilities, contexts[first_rows], sums[0], backoffs
            )
        )
    return weights


def _look_up_ngrams(
    tokens: DataFrame,
    model: KatzModel,
    size: int,
    wave: _Wave,
    reply_exchange: Exchange,
) -> DataFrame:
    """Look up tokens in one table, returning per-row sums and requests for lower-order tables."""
    layout = model.layout
    hot_stats = model.levels[:size]
    is_highest_order = size == len(model.levels)
    baseline_total = model.tokens + BASELINE_PRIOR * (model.vocabulary + 1)
    # The discounted unigram mass is split among the out-of-vocabulary words.
    oov_divisor = model.vocabulary + 1 if size == 1 else 1

    def score_baseline(words: np.ndarray, bigrams: _LevelWeights) -> Records:
        """Score unigrams using bigram context counts, as each token is a context exactly once."""
        indices = arrays.find_indices(
            words, np.concatenate([layout.hot, bigrams.contexts])
        )
        counts = np.concatenate([hot_stats[1].counts, bigrams.counts, [0]])
        return {
            "n_tokens": np.ones(len(words), bool),
            "n_known": (counts > 0).take(indices),
            "base_score": _to_fixed_point_cost(
                (counts + BASELINE_PRIOR) / baseline_total
            ).take(indices),
        }

    def build_backoff_requests(grams: _Grams, keys: np.ndarray) -> pa.Table:
        records = grams.records(row_key=keys)
        shards = grams.shards_to_ask(layout, keys)
        return _with_topic(
            f"{len(grams.hashes)}-grams", layout.exchange.pack(records, shards)
        )

    def score_partition(parcels: pa.Table, partition: pa.Table) -> pa.Table:
        if len(parcels) == 0:
            return _with_topic("replies", parcels)
        weights = _compute_weights(partition, hot_stats, layout)
        requests = deserialize_payloads(parcels)
        grams = _Grams.of_records(requests, layout)
        keys = requests["row_key"]
        token_metrics = (
            score_baseline(grams.hashes[-2], weights[1]) if is_highest_order else {}
        )
        costs = np.zeros(len(keys), np.int64)
        rows = np.arange(len(keys))
        backoff_requests = []
        for length in range(size, 0, -1):
            level_weights = weights[length - 1]
            level_stats = hot_stats[length - 1]
            factors = _look_up_probabilities(
                grams.key(), level_weights, level_stats, layout
            )
            misses = np.flatnonzero(factors == 0)
            grams = grams.take(misses)
            hot_contexts = grams.homes(layout)[1]
            cold_contexts = _find_shard_keys(grams.key(0, -1), level_weights.contexts)
            factors[misses] = arrays.take_or_default(
                level_weights.backoffs, cold_contexts, 1
            )
            if length == size:
                factors[misses] *= (
                    arrays.take_or_default(level_stats.backoffs, hot_contexts, 1)
                    / oov_divisor
                )
                local_rows = np.arange(len(misses))
            else:
                local_rows = np.flatnonzero(hot_contexts < 0)
                remote_rows = np.flatnonzero(hot_contexts >= 0)
                backoff_requests.append(
                    build_backoff_requests(
                        grams.take(remote_rows), keys[rows[misses[remote_rows]]]
                    )
                )
            costs[rows] += _to_fixed_point_cost(factors)
            grams = grams.take(local_rows, start=1)
            rows = rows[misses[local_rows]]

        run_starts = np.flatnonzero(arrays.changes(keys))
        sums = {"row_key": keys[run_starts]} | dict.fromkeys(
            _SUM_COLUMNS, np.zeros(len(run_starts), np.uint8)
        )
        for name, values in (token_metrics | {"score": costs}).items():
            total = np.add.reduceat(values, run_starts)
            # Costs often repeat, but the payload encoding only compresses them if they are floats.
            sums[name] = (
                _downcast_counts(total) if values.dtype == bool else total.astype(float)
            )
        replies = reply_exchange.pack(
            sums, arrays.scale(arrays.mix64(keys[run_starts]), reply_exchange.shards)
        )
        return pa.concat_tables([_with_topic("replies", replies), *backoff_requests])

    def read_wave_partitions(name: str, topic: str) -> DataFrame:
        payloads = _read(tokens.sparkSession, f"{model.root}/{name}")
        shard = F.col("shard")
        last_shard = wave.first + wave.exchange.shards - 1
        wave_payloads = payloads.filter(shard.between(wave.first, last_shard))
        return wave_payloads.withColumns(
            {"shard": shard - wave.first, "topic": F.lit(topic)}
        )

    table = read_wave_partitions(f"{size}-grams", "table")
    table = (
        table.union(read_wave_partitions("loans", "loans"))
        if is_highest_order
        else table
    )
    cogrouped = wave.exchange.deliver(tokens).cogroup(
        group_by_shard(table, wave.exchange.shards)
    )
    return cogrouped.applyInArrow(score_partition, _TOPIC_SCHEMA)


def _look_up_probabilities(
    keys: np.ndarray, weights: _LevelWeights, hot: HotNgramStats, layout: NgramLayout
) -> np.ndarray:
    """Return each n-gram's probability, or zero if it is neither hot nor in the partition."""
    probabilities = arrays.take_or_default(
        weights.probabilities, _find_shard_keys(keys, weights.keys), 0
    )
    misses = np.flatnonzero(probabilities == 0)
    probabilities[misses] = arrays.take_or_default(
        hot.probabilities, arrays.find_indices(keys[misses], layout.hot), 0
    )
    return probabilities


def _find_shard_keys(keys: np.ndarray, shard_keys: np.ndarray) -> np.ndarray:
    """Find key indices, rehashing by an odd multiplier because a shard's keys may share high bits."""
    if len(keys) == 0:
        return np.zeros(0, np.int64)
    return arrays.find_hash_indices(
        keys * arrays.GOLDEN_GAMMA, shard_keys * arrays.GOLDEN_GAMMA
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _to_fixed_point_cost(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) * -_COST_SCALE).astype(np.int64)


def _sum_by(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum integer values by group, adding high and low bits separately to keep float sums exact."""
    if values.dtype.kind == "u":
        return np.bincount(group_ids, values)
    high_bits = np.floor(values * 2.0**-24) * 2.0**24
    return np.bincount(group_ids, high_bits) + np.bincount(
        group_ids, values - high_bits
    )


def _with_topic(topic: str, parcels: pa.Table) -> pa.Table:
    return parcels.append_column("topic", pa.repeat(topic, len(parcels)))


def _filter_by_topic(parcels: DataFrame, topic: str) -> DataFrame:
    return parcels.filter(F.col("topic") == topic).drop("topic")


def _merge_messages(parcels: pa.Table) -> pa.Table:
    return build_payload_row(parcels["shard"][0].as_py(), deserialize_payloads(parcels))


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(path)
