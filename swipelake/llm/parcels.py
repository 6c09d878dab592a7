"""Shuffle billions of small records as compressed binary payloads.

Spark adds about twenty bytes and a microsecond of overhead per shuffled row, several times the cost
of an n-gram or fingerprint. Each task therefore sends all its records for a shard as one payload.
"""

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from swipelake.llm import arrays
from swipelake.llm.frames import group_by_shard

PAYLOAD_SCHEMA = "shard int, parcel binary"

Records = dict[str, np.ndarray]


@dataclass(frozen=True)
class Exchange:
    """Shuffles records to their target shards.

    A task emits at most ``fan_out`` payloads per batch, which keeps payloads large at any scale.
    With more shards than that, each payload targets a shard range and is repartitioned in later
    shuffle stages.
    """

    shards: int
    fan_out: int = 256

    def pack(self, records: Records, shard_ids: np.ndarray) -> pa.Table:
        """Serialize records into ``PAYLOAD_SCHEMA`` rows for the first shuffle stage."""
        return _partition_records(
            records | {"shard": shard_ids.astype(np.int32)}, self._widths()[0]
        )

    def deliver(self, payloads: DataFrame) -> GroupedData:
        """Shuffle the payloads and group them by target shard."""
        widths = self._widths()
        for input_width, output_width in zip(widths, widths[1:]):
            payloads = _repartition_payloads(payloads, input_width, output_width)
        return group_by_shard(payloads, self.shards)

    def _widths(self) -> list[int]:
        """Return the number of shards a payload covers at each shuffle stage."""
        num_stages = next(n for n in count(1) if self.fan_out**n >= self.shards)
        return [
            math.ceil(self.shards ** (1 / num_stages)) ** level
            for level in reversed(range(num_stages))
        ]


def serialize_records(records: Records) -> bytes:
    """Serialize named arrays, which may differ in length, into a single payload.

    Integers compress best when split into byte planes, and floats in their original layout.
    Unsigned 64-bit values are incompressible hashes, so only their zeros are omitted.
    """
    codec, header, buffers = pa.Codec("zstd"), [], []
    for name, values in records.items():
        values = np.ascontiguousarray(values)
        if values.dtype == np.uint64:
            buffer = (
                np.packbits(values != 0).tobytes()
                + values.compress(values != 0).tobytes()
            )
        else:
            buffer = codec.compress(_byte_planes(values).ravel(), asbytes=True)
        header.append((name, values.dtype.str, len(values), len(buffer)))
        buffers.append(buffer)
    return b"".join([json.dumps(header).encode(), b"\n", *buffers])


def deserialize_records(payload: bytes) -> Records:
    """Deserialize a payload into named arrays."""
    codec = pa.Codec("zstd")
    offset = payload.index(b"\n") + 1
    records = {}
    for name, dtype, num_rows, size in json.loads(payload[:offset]):
        buffer = np.frombuffer(payload, np.uint8, size, offset)
        values = np.zeros(num_rows, dtype)
        if values.dtype == np.uint64:
            nonzero_idx = np.flatnonzero(
                np.unpackbits(buffer, count=num_rows).view(bool)
            )
            values[nonzero_idx] = buffer[size - 8 * len(nonzero_idx) :].view(np.uint64)
        else:
            decompressed = np.frombuffer(
                codec.decompress(buffer, values.nbytes), np.uint8
            )
            for plane, source in zip(
                _byte_planes(values), decompressed.reshape(_byte_planes(values).shape)
            ):
                plane[:] = source
        records[name], offset = values, offset + size
    return records


def build_payload_row(shard: int, records: Records) -> pa.Table:
    """Serialize records into a single ``PAYLOAD_SCHEMA`` row for ``shard``."""
    return pa.table(
        {"shard": pa.array([shard], pa.int32()), "parcel": [serialize_records(records)]}
    )


def deserialize_payloads(payloads: pa.Table | pa.RecordBatch) -> Records:
    """Deserialize and concatenate the ``parcel`` column, which must have at least one row."""
    return concat_records(
        deserialize_records(payload.as_py()) for payload in payloads["parcel"]
    )


def concat_records(batches: Iterable[Records]) -> Records:
    """Concatenate batches of records with the same columns, emptying the input dicts."""
    batches = list(batches)
    return {
        name: np.concatenate([batch.pop(name) for batch in batches])
        for name in list(batches[0])
    }


def take(records: Records, indices: np.ndarray) -> Records:
    """Select the records at the given indices."""
    return {name: values.take(indices) for name, values in records.items()}


def _byte_planes(values: np.ndarray) -> np.ndarray:
    """Return a byte view with one row per byte position for integers, or a single row for floats."""
    return (
        values.view(np.uint8)
        .reshape(-1, 1 if values.dtype.kind == "f" else values.itemsize)
        .T
    )


def _partition_records(records: Records, width: int) -> pa.Table:
    range_ids = records["shard"] // width if width > 1 else records.pop("shard")
    min_range_id = range_ids.min(initial=np.iinfo(np.int32).max)
    range_ids = (range_ids - min_range_id).astype(np.uint16)
    order = np.argsort(range_ids, kind="stable")
    offsets = arrays.lengths_to_offsets(np.bincount(range_ids))
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    payloads = [
        serialize_records(take(records, order[offsets[i] : offsets[i + 1]]))
        for i in nonempty_idx
    ]
    shard_ids = pa.array((min_range_id + nonempty_idx) * width, pa.int32())
    return pa.table({"shard": shard_ids, "parcel": pa.array(payloads, pa.binary())})


def _repartition_payloads(
    payloads: DataFrame, input_width: int, output_width: int
) -> DataFrame:
    """Repartition payloads from ranges of ``input_width`` shards to ranges of ``output_width``.

    Each input range is salted into ``input_width`` groups, each about the size of one shard.
    """
    # A retried task may serialize its records in a different order, but its partition id is stable.
    salt = F.spark_partition_id() % input_width
    grouped = payloads.withColumn("relay", salt).groupBy("shard", "relay")
    return grouped.applyInArrow(
        lambda rows: _partition_records(deserialize_payloads(rows), output_width),
        PAYLOAD_SCHEMA,
    )
