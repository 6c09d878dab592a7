"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that give every source its target word count, the chosen ones are closest
in relative entropy to sampling each document once. They are ``min(max_copies, exp(tilt * size))``,
with one exponential tilt parameter per source, so the rates of long documents change the most.
The tilts minimise the convex dual. Each Newton iteration is one aggregation over a histogram of
documents by source and size, and the rates are then rounded to integer copy counts.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.llm.frames import KeyedRows, hash_shard, store, text_or_empty
from swipelake.llm.texts import Texts, rebatch_by_size
from swipelake.operators.joins import Lookup, join_null_safe

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

# Per-source statistics are collected and broadcast, so the number of sources is limited.
MAX_SOURCES = 1_000_000

_LOT_DOCUMENTS = 2000
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 200
# At this tilt, the sampling rate underflows to zero even for a one-word document.
_MIN_TILT = -800.0

_PLAN_SCHEMA = (
    "row_key long, doc_id long, source string, size long, source_size long, target double, "
    "rate double, copies int"
)


def plan_mix(
    docs: DataFrame, weights: Weights, max_copies: int = 3, share: float = 1.0
) -> DataFrame:
    """Compute each row's sampling ``rate`` and round it to an integer number of ``copies``.

    The other columns are ``doc_id``, ``source``, ``size`` in words, ``source_size`` and the
    source's ``target``. A ``share`` of the total word count is allocated to sources by ``weights``:
    either a mapping, where missing sources have weight 0, or a function of the sources in code point
    order. Null is a separate source and sorts last. Targets are capped at ``max_copies`` times the
    source size and rows at ``max_copies`` copies; the excess goes to the other sources by weight.

    A text that is null or has no words has size 0 and is never sampled. Duplicate rows are separate
    documents, ties are broken by a hash of the id, and results are deterministic regardless of input
    partitioning. Other columns are ignored, and empty input gives empty output.
    """
    keyed = KeyedRows(docs.select("doc_id", "text", "source"))
    return _build_plan(keyed, weights, max_copies, share).drop("row_key")


def mix_sources(
    docs: DataFrame, weights: Weights, max_copies: int = 3, share: float = 1.0
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as ``plan_mix`` specifies."""
    keyed = KeyedRows(docs)
    plan_df = _build_plan(keyed, weights, max_copies, share).select("row_key", "copies")
    with keyed.slim_steps():
        copies_lookup = Lookup(plan_df.filter(F.col("copies") > 0), ["row_key"])
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        copies_lookup.join_unique(keyed.rows, "inner")
        .select("row", copy_index)
        .select("row.*")
    )


def allocate_targets(caps: np.ndarray, weights: np.ndarray, total: float) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the remaining sources."""
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("Weights must be finite and not negative.")
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap], is_active[exceeds_cap] = caps[exceeds_cap], False
    return targets


def _build_plan(
    keyed: KeyedRows, weights: Weights, max_copies: int, share: float
) -> DataFrame:
    doc_id = F.col("row.doc_id").cast("long")
    source = F.col("row.source").cast("string")
    doc_sizes_df = keyed.rows.select(
        "row_key", doc_id, source, _word_count(text_or_empty("row.text"))
    )
    doc_sizes_df = store(doc_sizes_df.toDF("row_key", "doc_id", "source", "size"))
    with keyed.slim_steps():
        histogram_df = store(doc_sizes_df.groupBy("source", "size").count())

    source_stats = _collect_source_stats(histogram_df)
    names = source_stats["source"].to_pylist()
    sizes = source_stats["source_size"].to_numpy()
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_targets(
        max_copies * sizes, np.array(source_weights, float), share * sizes.sum()
    )
    source_stats = source_stats.append_column("target", pa.array(targets))
    source_stats = source_stats.append_column(
        "tilt", pa.array(_solve_dual(histogram_df, source_stats, max_copies))
    )

    shard_id = hash_shard(F.ceil(F.col("documents") / _LOT_DOCUMENTS), "row_key")
    rates_df = _join_source_stats(doc_sizes_df, source_stats).select(
        *doc_sizes_df.columns,
        "source_size",
        "target",
        _sampling_rate(max_copies).alias("rate"),
        shard_id,
    )
    shards = rates_df.withColumn("ticket", F.xxhash64("row_key", "size")).groupBy(
        "source", "shard"
    )
    return shards.applyInArrow(
        lambda shard: _round_copy_counts(shard, max_copies), _PLAN_SCHEMA
    )


def _word_count(text: Column) -> Column:
    @F.arrow_udf("long")
    def word_count(texts: pa.Array) -> pa.Array:
        blocks = rebatch_by_size([pa.record_batch({"text": texts})], 1 << 20)
        counts = [Texts.of(block["text"]).words().counts for block in blocks]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    return word_count(text)


def _collect_source_stats(histogram_df: DataFrame) -> pa.Table:
    """Collect ``number``, ``documents`` and ``source_size`` for each ``source``, in sorted order."""
    source_size = F.sum(F.col("size") * F.col("count")).alias("source_size")
    totals_df = histogram_df.groupBy("source").agg(
        F.sum("count").alias("documents"), source_size
    )
    source_stats = (
        totals_df.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"The documents have more than {MAX_SOURCES} sources.")
    return source_stats.append_column("number", pa.array(np.arange(len(source_stats))))


def _join_source_stats(rows: DataFrame, source_stats: pa.Table) -> DataFrame:
    return join_null_safe(
        rows, F.broadcast(rows.sparkSession.createDataFrame(source_stats)), ["source"]
    )


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _solve_dual(
    histogram_df: DataFrame, source_stats: pa.Table, max_copies: int
) -> np.ndarray:
    """Solve for each source's tilt by Newton's method, bisecting when a step leaves its bracket.

    Each document has exactly one source, so the Hessian is diagonal. A source whose target is zero
    or at its cap starts at the corresponding end of its bracket and stays there.
    """
    targets = source_stats["target"].to_numpy()
    sizes = source_stats["source_size"].to_numpy()
    low, high = (
        np.full(len(source_stats), bound) for bound in (_MIN_TILT, math.log(max_copies))
    )
    tilts = np.select([targets <= 0, targets >= max_copies * sizes], [low, high])
    expected_words = F.col("count") * F.col("size") * _sampling_rate(max_copies)
    is_uncapped = F.col("tilt") * F.col("size") <= math.log(max_copies)
    moments = F.sum(expected_words), F.sum(
        F.when(is_uncapped, expected_words * F.col("size")).otherwise(0.0)
    )
    for _ in range(_MAX_ITERATIONS):
        joined_df = _join_source_stats(
            histogram_df, source_stats.append_column("tilt", pa.array(tilts))
        )
        source_moments = (
            joined_df.groupBy("number").agg(*moments).toArrow().sort_by("number")
        )
        gradient = source_moments[1].to_numpy() - targets
        curvature = source_moments[2].to_numpy()
        has_converged = np.abs(gradient) <= np.maximum(_TOLERANCE * targets, 0.1)
        if has_converged.all():
            return tilts
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        newton_tilts = tilts - gradient / np.maximum(curvature, 1e-100)
        next_tilts = np.where(
            (low < newton_tilts) & (newton_tilts < high), newton_tilts, (low + high) / 2
        )
        tilts = np.where(has_converged, tilts, next_tilts)
    raise ArithmeticError("The rates did not converge.")


def _round_copy_counts(shard: pa.Table, max_copies: int) -> pa.Table:
    """Round rates to copy counts, longest document first, carrying the word count error forward."""
    shard = shard.sort_by([("size", "descending"), ("ticket", "ascending")])
    copies, residual_words = [], 0.0
    for size, rate in zip(shard["size"].to_pylist(), shard["rate"].to_pylist()):
        residual_words += rate * size
        copies.append(
            min(max(round(residual_words / size), 0), max_copies) if size else 0
        )
        residual_words -= copies[-1] * size
    return shard.drop_columns(["shard", "ticket"]).append_column(
        "copies", pa.array(copies, "int32")
    )
