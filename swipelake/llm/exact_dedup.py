"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Each text is keyed by a prefix of its SHA-256. A directory maps the leading bits of a key to a
bucket, a Parquet folder containing the distinct texts in one key range. A bucket that would
overflow is split on its next bit, doubling the directory if its depth is too small. Each bucket is
written by a single task, which resolves key collisions by chaining and byte comparison, so results
never depend on a hash alone. Adding documents rewrites only the affected buckets.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from swipelake.llm.frames import (
    KeyedRows,
    shuffle_cleanup,
    id_sort_key,
    checkpoint_with_metrics,
    text_or_empty,
)
from swipelake.llm.texts import rebatch_by_size
from swipelake.session import shared_folder, stage
from swipelake.sources import files
from swipelake.sources.literals import no_rows

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"

# Cap the directory at 2 ** 22 slots to limit how much data is collected and broadcast.
_MAX_DEPTH = 22
_COMBINER_BYTES = 24 << 20
_BATCH_BYTES = 2 << 20
_BYTES_PER_MEMBER = 300

_MEMBER_TYPE = pa.struct(
    {"order": pa.int64(), "row_key": pa.int64(), "doc_id": pa.int64()}
)
_INCOMING_SCHEMA = pa.schema(
    {"text": pa.binary(), "sha256": pa.string(), "members": pa.list_(_MEMBER_TYPE)}
)
# Only the head of a duplicate group stores the text. Other rows hold the results for its duplicates.
_ENTRY_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "key": pa.int64(),
        "arrival": pa.int64(),
        "is_head": pa.bool_(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "size": pa.int32(),
        "text": pa.binary(),
    }
)


def find_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are duplicates if their full texts match after collapsing each run of ASCII whitespace to
    one space. Null text is treated as empty. Each group keeps the row with the smallest ``doc_id``
    (nulls last), and keeps exactly one row even if that ID is repeated. Other columns are ignored,
    and empty input produces an empty result.
    """
    return _create_temp_index(docs_df.sparkSession).add(docs_df)


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    keyed_rows = KeyedRows(docs_df)
    results_df = _create_temp_index(docs_df.sparkSession).add_keyed(keyed_rows)
    return keyed_rows.without(results_df.where(~F.col("kept")))


class BucketDirectory:
    """Extendible hash directory that maps each ``depth``-bit key prefix to a bucket.

    A bucket ID is a leading 1 bit followed by the bucket's key prefix, so bucket ``n``
    splits into ``2n`` and ``2n + 1``.
    """

    def __init__(self, buckets: Iterable[int]):
        buckets = list(buckets)
        self.depth = max(buckets).bit_length() - 1
        self.slots = np.zeros(1 << self.depth, np.int64)
        for bucket in buckets:
            self.slots[_get_bucket_slots(bucket, self.depth)] = bucket

    def split_overfull(
        self, bucket: int, range_bytes: np.ndarray, capacity: int
    ) -> list[int]:
        """Recursively split a bucket that exceeds ``capacity`` and return the resulting bucket IDs.

        ``range_bytes`` gives the size in bytes of each equal-width key range.
        """
        bucket_range_bytes = range_bytes[
            _get_bucket_slots(bucket, len(range_bytes).bit_length() - 1)
        ]
        if (
            bucket_range_bytes.sum() <= capacity
            or np.count_nonzero(bucket_range_bytes) < 2
        ):
            return [bucket]
        if bucket.bit_length() > self.depth:
            self.slots, self.depth = self.slots.repeat(2), self.depth + 1
        leaf_buckets = []
        for child in (2 * bucket, 2 * bucket + 1):
            self.slots[_get_bucket_slots(child, self.depth)] = child
            leaf_buckets += self.split_overfull(child, range_bytes, capacity)
        return leaf_buckets


class ExactIndex:
    """Persistent index of distinct texts, stored under ``root`` on storage shared by all nodes.

    Each bucket holds up to roughly ``bucket_bytes`` of text. ``key_bits`` is at most 60 and must not
    change for the lifetime of an index. Using fewer bits only lengthens collision chains.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bucket_bytes: int = 64 << 20,
        key_bits: int = 60,
    ):
        self.spark, self.root = spark, root
        self.bucket_bytes = bucket_bytes
        self.key_bits = key_bits

    def add(self, docs_df: DataFrame) -> DataFrame:
        """Index documents and return deduplication results as in ``find_exact_duplicates``.

        Previously indexed texts take precedence over new ones. The new version is published only
        after all buckets are written, so a failed call is safe to retry.
        """
        return self.add_keyed(KeyedRows(docs_df.select("doc_id", "text"))).drop(
            "row_key"
        )

    def add_keyed(self, keyed_rows: KeyedRows) -> DataFrame:
        """Index already keyed rows as ``add`` does, including ``row_key`` in the results."""
        version, bucket_paths = self.buckets()
        directory = BucketDirectory(bucket_paths)
        incoming_df, incoming_bytes = self._arrivals(keyed_rows)
        affected_buckets = self._buckets_of(incoming_df, directory)
        existing_df = self._read(
            [path for bucket in affected_buckets if (path := bucket_paths.pop(bucket))]
        )
        entries_df = incoming_df.drop("members", "sha256").unionByName(
            existing_df.where("is_head").drop("bucket", "arrival", "is_head"),
            allowMissingColumns=True,
        )
        range_bytes = self._loads(entries_df, directory, incoming_bytes)
        target_buckets = [
            leaf_bucket
            for bucket in affected_buckets
            for leaf_bucket in directory.split_overfull(
                bucket, range_bytes, self.bucket_bytes
            )
        ]
        path = f"{self.root}/buckets/{files.new_run_id()}"
        written_paths = self._write(entries_df, directory, target_buckets, path)
        self._publish(
            version + 1, bucket_paths | dict.fromkeys(target_buckets) | written_paths
        )
        return _build_dedup_results(incoming_df, self._read([path]))

    def buckets(self) -> tuple[int, dict[int, str | None]]:
        """Return the current version and the path of each bucket (None for an empty bucket)."""
        names = files.list_names(self.spark, f"{self.root}/directory")
        version = max((int(name) for name in names if name.isdigit()), default=0)
        if version == 0:
            return 0, {1: None}
        manifest_json = files.read_text(
            self.spark, f"{self.root}/directory/{version}/buckets.json"
        )
        manifest = json.loads(manifest_json)
        if manifest["key_bits"] != self.key_bits:
            raise ValueError(
                f"The index at {self.root} has keys of {manifest['key_bits']} bits."
            )
        return version, {
            int(bucket): path for bucket, path in manifest["folders"].items()
        }

    def _arrivals(self, keyed_rows: KeyedRows) -> tuple[DataFrame, int]:
        """Return the normalised texts, combined within each partition, and their total byte size."""
        normalised_text = F.regexp_replace(
            text_or_empty("row.text"), _IRREGULAR_WHITESPACE_PATTERN, " "
        ).cast("binary")
        doc_id = F.col("row.doc_id").cast("long").alias("doc_id")
        member = F.struct(id_sort_key("row.doc_id").alias("order"), "row_key", doc_id)
        normalised_df = keyed_rows.rows.select(
            normalised_text.alias("text"), member.alias("member")
        )
        hash_prefix = F.conv(F.substring("sha256", 1, 15), 16, 10).cast("long")
        first_member = F.array_min("members")
        incoming_df = normalised_df.mapInArrow(
            _combine_duplicates, from_arrow_schema(_INCOMING_SCHEMA)
        ).withColumns(
            {
                "key": F.shiftright(hash_prefix, 60 - self.key_bits),
                "order": first_member["order"],
                "arrival": first_member["row_key"],
                "keep_id": first_member["doc_id"],
                "group_size": F.size("members").cast("long"),
                "size": F.octet_length("text"),
            }
        )
        stage_compressed = partial(stage, compression="zstd")
        incoming_df, metrics = checkpoint_with_metrics(
            incoming_df, stage_compressed, size=F.sum("size")
        )
        return incoming_df, metrics["size"]

    def _slot(self, depth: int) -> Column:
        return F.shiftright("key", self.key_bits - depth).alias("slot")

    def _buckets_of(
        self, incoming_df: DataFrame, directory: BucketDirectory
    ) -> list[int]:
        if directory.depth == 0:
            return [1]
        slots = (
            incoming_df.select(self._slot(directory.depth)).distinct().toArrow()["slot"]
        )
        return np.unique(directory.slots[slots.to_numpy()]).tolist()

    def _loads(
        self, entries_df: DataFrame, directory: BucketDirectory, incoming_bytes: int
    ) -> np.ndarray:
        """Estimate the bytes of distinct text in equal-width key ranges narrower than any bucket."""
        required_depth = math.ceil(
            math.log2(max(incoming_bytes / self.bucket_bytes, 1))
        )
        depth = min(max(directory.depth, required_depth) + 3, self.key_bits, _MAX_DEPTH)
        distinct_df = entries_df.select("key", "size").distinct()
        slot_totals = (
            distinct_df.groupBy(self._slot(depth))
            .agg(F.sum("size").alias("load"))
            .toArrow()
        )
        range_bytes = np.zeros(1 << depth, np.int64)
        range_bytes[slot_totals["slot"].to_numpy()] = slot_totals["load"].to_numpy()
        return range_bytes

    def _write(
        self,
        entries_df: DataFrame,
        directory: BucketDirectory,
        target_buckets: list[int],
        path: str,
    ) -> dict[int, str]:
        """Write each target bucket from a single task and return the paths of non-empty buckets."""
        slot_mapping = {
            "slot": np.arange(len(directory.slots)),
            "bucket": directory.slots,
            "owner": np.searchsorted(sorted(target_buckets), directory.slots).astype(
                np.int32
            ),
        }
        resolved_df = (
            entries_df.select("*", self._slot(directory.depth))
            .join(
                F.broadcast(self.spark.createDataFrame(pa.table(slot_mapping))), "slot"
            )
            .repartitionById(max(len(target_buckets), 1), "owner")
            .sortWithinPartitions("key", F.asc_nulls_first("order"), "arrival")
            .mapInArrow(_resolve_chains, from_arrow_schema(_ENTRY_SCHEMA))
        )
        with shuffle_cleanup(self.spark):
            resolved_df.write.partitionBy("bucket").parquet(path, compression="zstd")
        partition_dirs = [
            name for name in files.list_names(self.spark, path) if "=" in name
        ]
        return {
            int(name.partition("=")[2]): f"{path}/{name}" for name in partition_dirs
        }

    def _read(self, paths: list[str]) -> DataFrame:
        schema = from_arrow_schema(_ENTRY_SCHEMA)
        if not paths:
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _publish(self, version: int, bucket_paths: dict[int, str | None]) -> None:
        manifest_json = json.dumps({"key_bits": self.key_bits, "folders": bucket_paths})
        version_path = f"{self.root}/directory/{version}"
        if not files.publish_text(
            self.spark, version_path, "buckets.json", manifest_json
        ):
            raise RuntimeError(
                f"Another writer changed the index at {self.root}; add again."
            )


def _create_temp_index(spark: SparkSession) -> ExactIndex:
    return ExactIndex(
        spark, files.create_app_temp_folder(spark, f"{shared_folder(spark)}/indexes")
    )


def _get_bucket_slots(bucket: int, depth: int) -> slice:
    width = 1 << depth - (bucket.bit_length() - 1)
    start = bucket * width - (1 << depth)
    return slice(start, start + width)


def _combine_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine duplicates map-side in a 24 MB buffer to reduce shuffle size for large groups."""

    def group_by_text() -> Iterator[tuple[bytes, list]]:
        members_by_text, buffered_bytes = {}, 0
        for row in _rows(batches):
            buffered_bytes += _BYTES_PER_MEMBER + (
                0 if row["text"] in members_by_text else len(row["text"])
            )
            members_by_text.setdefault(row["text"], []).append(row["member"])
            if buffered_bytes > _COMBINER_BYTES:
                yield from members_by_text.items()
                members_by_text, buffered_bytes = {}, 0
        yield from members_by_text.items()

    combined_rows = (
        {"text": text, "sha256": hashlib.sha256(text).hexdigest(), "members": members}
        for text, members in group_by_text()
    )
    return _to_record_batches(combined_rows, _INCOMING_SCHEMA)


def _resolve_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve hash collisions and mark duplicates within one bucket.

    Input must be sorted by key, with each entry to keep ahead of its duplicates.
    """

    def resolve_entries() -> Iterator[dict]:
        for _, key_entries in groupby(_rows(batches), itemgetter("key")):
            chain: list[tuple[bytes, list[dict]]] = []
            for entry in key_entries:
                text = entry.pop("text")
                group = next(
                    (group for group_text, group in chain if group_text == text), []
                )
                if not group:
                    chain.append((text, group))
                group.append(entry)
            for text, (head, *duplicates) in chain:
                group_size = sum(entry["group_size"] for entry in (head, *duplicates))
                result = {"keep_id": head["keep_id"], "group_size": group_size}
                yield head | result | {"is_head": True, "text": text}
                yield from (
                    duplicate | result | {"is_head": False, "text": None}
                    for duplicate in duplicates
                )

    return _to_record_batches(resolve_entries(), _ENTRY_SCHEMA)


def _build_dedup_results(incoming_df: DataFrame, resolved_df: DataFrame) -> DataFrame:
    resolved_df = resolved_df.select("arrival", "keep_id", "group_size", "is_head")
    joined_df = incoming_df.select("arrival", "sha256", "members").join(
        resolved_df.hint("merge"), "arrival"
    )
    is_kept = F.col("is_head") & (F.col("row_key") == F.col("arrival"))
    return joined_df.select("*", F.inline("members")).select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        F.col("sha256").alias("text_sha256"),
        "row_key",
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        yield from batch.to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _BYTES_PER_MEMBER + len(row["text"] or b"")
        if buffered_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
