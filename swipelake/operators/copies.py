"""Skew-tolerant deduplication for batch and streaming DataFrames."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.operators.joins import join_lookup

# Maximum 64-bit words in the Bloom filter of duplicate keys, so that it can always be broadcast.
_FILTER_WORDS = 1 << 20


def flag_possible_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``may_repeat``: true for every row with duplicate ``keys``, plus a few false positives.

    Only hashes are shuffled, and each duplicate hash sets three bits in a Bloom filter. Unflagged
    rows can skip grouping by these keys. Nulls compare equal. ``rows`` is recomputed, so it must
    be deterministic.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    word_index = F.pmod("_hash", F.lit(_FILTER_WORDS)).alias("_word")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, shiftright(_hash, {shift}) & 63)" for shift in (40, 46, 52)
        )
    )
    duplicate_hashes = hashed.groupBy("_hash").count().filter(F.col("count") > 1)
    bloom_filter = duplicate_hashes.groupBy(word_index).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = join_lookup(hashed.select("*", word_index), bloom_filter, ["_word"])
    is_possible_duplicate = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined.withColumn("may_repeat", is_possible_duplicate).drop(
        "_hash", "_word", "_bits"
    )


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per value of the ``key`` column; for streams, keep the first to arrive.

    Streaming shuffles all rows for a key to the task that holds its state, without the map-side
    aggregation used in batch queries. To limit skew, each Arrow batch is deduplicated before the
    shuffle, leaving at most one row per key in each batch.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), keys))

    if rows.isStreaming:
        rows = rows.mapInArrow(deduplicate_batches, rows.schema)
    return rows.dropDuplicates([key])
