"""Small numpy and Arrow helpers for the work inside tasks: hashing, grouping and ragged rows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into unsigned 64-bit hashes, one to one."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _FIRST_MULTIPLIER
    hashes ^= hashes >> 27
    hashes *= _SECOND_MULTIPLIER
    hashes ^= hashes >> 31
    return hashes


def extend(hashes: np.ndarray, by: np.ndarray) -> np.ndarray:
    """The hashes of sequences that have grown by one element each."""
    return mix64(hashes * GOLDEN_GAMMA + by.astype(np.uint64, copy=False))


def scale(hashes: np.ndarray, size: int) -> np.ndarray:
    """A number below ``size`` for each hash, taken from its high bits."""
    return ((hashes >> 32) * np.uint64(size) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, and where the last one stops."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element of ragged rows, the number of its row."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each ragged row; zero for an empty one."""
    filled = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(filled), *values.shape[1:]), values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """True for the first value, and wherever a value differs from the one before it."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable order of 64-bit hashes.

    Sorting values is three times as fast as sorting indexes, so the index rides in the low bits.
    The few hashes that differ only there are put right afterwards.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & low).view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
    return order


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index of each distinct hash, and the number of every element's group."""
    order = argsort_hashes(hashes)
    opens = changes(hashes[order])
    numbers = np.empty(len(hashes), np.int64)
    numbers[order] = np.cumsum(opens) - 1
    return order[opens], numbers


def find_indices(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The first index of each key in ``among``, or -1."""
    return pc.index_in(pa.array(keys), pa.array(among)).fill_null(-1).to_numpy()


def find_hash_indices(hashes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Like ``find`` in a fraction of the memory, since high bits tell where a hash sorts to."""
    order = argsort_hashes(among)
    listed = np.append(among[order], np.iinfo(np.uint64).max)
    starts = lengths_to_offsets(
        np.bincount(scale(listed, len(listed)), minlength=len(listed))
    )
    places = starts[scale(hashes, len(listed))]
    short = np.flatnonzero(listed[places] < hashes)
    while len(short):
        places[short] += 1
        short = short[listed[places[short]] < hashes[short]]
    places[listed[places] != hashes] = -1
    return np.append(order, -1)[places]


def take_or_default(
    values: np.ndarray, found: np.ndarray, missing: float
) -> np.ndarray:
    """The values at the indexes that ``find`` gave, and ``missing`` where it found nothing."""
    return np.append(values, np.array(missing, values.dtype))[found]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The ragged rows of a flat array as Arrow binary values."""
    bounds = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, bounds, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The ragged rows of a flat array as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as Arrow lists."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
