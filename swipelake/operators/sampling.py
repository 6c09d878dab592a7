"""Deterministic sampling with exact sample sizes.

Every row gets a sampling key (``_ticket``) in [0, 1): a hash of the seed, its content and its index
among duplicates. The lowest keys are selected, so the result is independent of input order. As in
Meng (2013), "Scalable simple random sampling and stratified sampling", keys above a cutoff are
rejected during the scan. Full rows are shuffled only for the few remaining candidates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.functions.conditions import any_of
from swipelake.operators.joins import join_lookup
from swipelake.operators.sequences import block_of, add_sequence_numbers
from swipelake.session import checkpoint

# Rows occurring more often skip the prefilter via a lookup; for the rest, this many keys are tested.
_DUPLICATE_COUNT_THRESHOLD = 4
_COPIES_PER_CHUNK = 65_536
# The probability of a stratum having too few keys below its cutoff is under e ** -70, or 1e-30.
_CONFIDENCE_FACTOR = 70


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``ceil(stratum_rows / one_in)`` rows from each stratum.

    Adds ``sample_no`` and ``stratum_rows``.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(F.lit(seed), *rows.columns, *map(F.isnull, rows.columns))
    hashed = rows.withColumns({"_stratum": F.struct(*strata), "_hash": row_hash})
    size = F.col("stratum_rows")
    stratum_sizes = hashed.groupBy("_stratum").agg(F.count("*").alias("stratum_rows"))
    cutoffs = stratum_sizes.withColumn("_cutoff", _cutoff(F.ceil(size / one_in), size))
    hash_counts = hashed.groupBy("_hash").agg(F.count("*").alias("_repeats"))
    frequent_hashes = hash_counts.filter(F.col("_repeats") > _DUPLICATE_COUNT_THRESHOLD)

    # Identical rows pass or fail the prefilter together, so they can be numbered afterwards.
    enriched = join_lookup(
        join_lookup(hashed, cutoffs, ["_stratum"]), frequent_hashes, ["_hash"]
    )
    is_candidate = F.isnotnull("_repeats") | any_of(
        _ticket(F.lit(copy)) < F.col("_cutoff")
        for copy in range(1, _DUPLICATE_COUNT_THRESHOLD + 1)
    )
    candidates = (
        _number_duplicates(enriched.filter(is_candidate))
        .withColumn("_ticket", _ticket(F.col("_copy")))
        .filter(F.col("_ticket") < F.col("_cutoff"))
    )
    estimated_rank = F.floor(F.col("_ticket") * size)
    ranked = add_sequence_numbers(
        candidates, ["_stratum"], ["_ticket", *rows.columns], block_of(estimated_rank)
    )
    return ranked.filter(F.col("position") <= F.ceil(size / one_in)).select(
        F.col("position").alias("sample_no"), size, *rows.columns
    )


def _ticket(copy: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64("_hash", copy.cast("long")), 11) / 2**53


def _cutoff(quota: Column, size: Column) -> Column:
    """Return a Chernoff-bound cutoff that very likely keeps at least ``quota`` of ``size`` rows."""
    return (
        quota
        + _CONFIDENCE_FACTOR
        + F.sqrt(_CONFIDENCE_FACTOR**2 + 2 * _CONFIDENCE_FACTOR * quota)
    ) / size


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``_copy``, a 1-based index within each group of identical rows.

    Duplicates are counted and then exploded back into rows, with large groups split across tasks.
    """
    group_size = F.col("_copies")
    start = F.col("_start")
    counts = checkpoint(rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies")))
    chunk_starts = F.explode(F.sequence(F.lit(1), group_size, F.lit(_COPIES_PER_CHUNK)))
    small_groups = counts.filter(group_size <= _COPIES_PER_CHUNK).withColumn(
        "_start", F.lit(1)
    )
    large_groups = counts.filter(group_size > _COPIES_PER_CHUNK).withColumn(
        "_start", chunk_starts
    )
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    chunks = small_groups.unionByName(
        large_groups.repartition(num_partitions, "_hash", "_start")
    )
    indices = F.sequence(start, F.least(group_size, start + _COPIES_PER_CHUNK - 1))
    return chunks.select(*rows.columns, F.explode(indices).alias("_copy"))
