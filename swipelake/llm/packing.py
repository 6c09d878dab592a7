"""Best-fit packing of documents into as few training sequences as possible.

Documents are split only if they exceed the sequence capacity. The resulting chunks are hashed
evenly into shards. Each shard is a random sample of the chunk lengths, so it packs about as tightly
as the whole corpus would. Every shard is solved by bin completion.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.llm import arrays
from swipelake.llm.bin_completion import assign_bins
from swipelake.llm.frames import (
    group_by_shard,
    hash_shard,
    get_shard_count,
    checkpoint_with_metrics,
    text_or_empty,
    use_small_batches,
)
from swipelake.llm.texts import rebatch_by_size
from swipelake.llm.tokens import Encoder
from swipelake.sources import files

_BLOCK_BYTES = 1 << 19


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each full text is tokenized and followed by ``end_id``, so a null or empty text yields one
    token. Only documents longer than ``capacity`` are split, and only the first chunk can be short.
    ``ids`` holds little-endian unsigned 32-bit integers. Duplicate rows are chunked separately,
    null ids are preserved, and other columns are ignored. ``tokenizer_path`` is a ``tokenizers``
    file on any storage that Spark can read.
    """
    spark = use_small_batches(docs.sparkSession)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": files.read_text(spark, tokenizer_path)}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse a broadcast value across a job's tasks, which preserves the encoder's cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in rebatch_by_size(batches, _BLOCK_BYTES):
            token_ids, offsets = tokenizer_broadcast.value["encoder"].encode(
                batch["text"]
            )
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            chunk_counts = -(-sizes // capacity)
            row_idx = np.repeat(np.arange(len(sizes)), chunk_counts)
            chunk_idx = arrays.concat_ranges(0, chunk_counts)
            stop = sizes[row_idx] - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity
            length = np.minimum(stop, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": arrays.to_binary_array(
                        token_ids, arrays.lengths_to_offsets(length)
                    ),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 20_000,
    steps_per_chunk: int = 25,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Raises ``ValueError`` if a ``length`` is outside 1 to ``capacity``. ``steps_per_chunk`` limits
    only the search effort: every chunk is packed, and no shard does worse than best-fit decreasing.
    Chunks of equal length are placed in input order. Existing ``sequence_id`` and ``offset``
    columns are overwritten.
    """
    numbered = chunks.select(
        F.struct("*").alias("row"),
        F.col("length").cast("long"),
        F.monotonically_increasing_id().alias("number"),
    )
    is_valid = F.col("length").between(1, capacity)
    numbered, metrics = checkpoint_with_metrics(
        numbered, rows=F.count("*"), valid=F.count_if(is_valid)
    )
    if metrics["valid"] < metrics["rows"]:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        lengths = shard["length"].to_numpy()
        bins = assign_bins(lengths, capacity, steps_per_chunk * shard_pieces)
        order = np.argsort(bins, kind="stable")
        bins = bins[order]
        starts = arrays.lengths_to_offsets(lengths[order])[:-1]
        assignments = {
            "row": shard["row"].take(order),
            "sequence_id": bins + (shard["shard"][0].as_py() << 32),
            "offset": starts - starts[arrays.changes(bins)][bins],
        }
        return pa.table(assignments)

    num_shards = get_shard_count(metrics["rows"], shard_pieces)
    placeholder_columns = dict.fromkeys(
        ("sequence_id", "offset"), F.lit(0).cast("long")
    )
    schema = numbered.select("row").withColumns(placeholder_columns).schema
    grouped = group_by_shard(
        numbered.select("*", hash_shard(num_shards, "number")), num_shards
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    row = row.withField("offset", F.col("offset")).alias("row")
    return grouped.applyInArrow(pack_shard, schema).select(row).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and chunk start ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_chunks)
    return grouped.select(
        "sequence_id", token_ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )
