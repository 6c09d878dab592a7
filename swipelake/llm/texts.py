"""Vectorised word splitting and hashing for batches of texts stored as flat UTF-8 buffers."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipelake.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

_BYTES_PER_ROW = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges. Spans ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Texts:
    """Texts in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @property
    def first_bytes(self) -> np.ndarray:
        """The start offsets of the non-empty texts."""
        return self.offsets[:-1][np.diff(self.offsets) > 0]

    def cut(self, is_start: np.ndarray) -> Spans:
        """Split each text into contiguous spans, starting a new one wherever ``is_start`` is true."""
        is_start[self.first_bytes] = True
        starts = np.flatnonzero(is_start)
        return self._spans(starts, np.diff(starts, append=len(self.data)))

    def runs(self, byte_classes: np.ndarray) -> Spans:
        """Return the maximal runs of same-class bytes within each text, skipping class zero."""
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        in_run = byte_classes.astype(bool, copy=False)
        starts = np.flatnonzero(is_boundary[:-1] & in_run)
        return self._spans(
            starts, np.flatnonzero(is_boundary[1:] & in_run) + 1 - starts
        )

    def words(self) -> Spans:
        """Split the texts into words on ASCII whitespace."""
        return self.runs(is_non_whitespace(self.data))

    def octets(self) -> np.ndarray:
        """Return the next eight bytes as a zero-padded uint64 at every offset, including the end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def hashes(self, spans: Spans | None = None) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each span or, by default, of each text."""
        starts = spans.starts if spans else self.offsets[:-1]
        lengths = spans.lengths if spans else np.diff(self.offsets)
        packed_bytes = self.octets()
        hashes = mix64(
            keep_first_bytes(packed_bytes[starts], lengths)
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_span_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_span_idx] - 1) >> 3
        span_idx = np.repeat(long_span_idx, n_extra_chunks)
        chunk_offsets = concat_ranges(1, n_extra_chunks) << 3
        chunks = keep_first_bytes(
            packed_bytes[starts[span_idx] + chunk_offsets],
            lengths[span_idx] - chunk_offsets,
        )
        np.add.at(
            hashes,
            span_idx,
            mix64(chunks - chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes

    def _spans(self, starts: np.ndarray, lengths: np.ndarray) -> Spans:
        return Spans(starts, lengths, np.searchsorted(starts, self.offsets))


def keep_first_bytes(packed_bytes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Zero all but the first (low-order) ``sizes`` bytes of each 64-bit integer."""
    return packed_bytes & _LOW_BYTE_MASKS.take(sizes, mode="clip")


def is_in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~is_in_ascii_range(data, "\t", "\r")


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters of either case."""
    return is_in_ascii_range(data | 0x20, "a", "z")


def lower_case(texts: Texts) -> Texts:
    """Lowercase ASCII letters only, which preserves byte offsets."""
    is_upper = is_in_ascii_range(texts.data, "A", "Z").view(np.uint8)
    return Texts(texts.data | is_upper << 5, texts.offsets)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` of ``text``, never splitting a text."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)
