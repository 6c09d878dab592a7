"""Build suffix and longest common prefix (LCP) arrays by induced sorting in external memory.

Based on Bingmann, Fischer and Osipov (2013). A suffix is *S-type* if it sorts before the next
suffix in the text, and *L-type* otherwise. *Samples* are the leftmost S-type (LMS) suffixes, which
follow an L-type suffix, plus enough others to keep consecutive samples at most ``LOOKBACK_SYMBOLS``
apart. A sample's *substring* extends to the next sample. Replacing each substring with its *name*
(lexicographic rank) gives a reduced text of at most half the length, whose suffixes are sorted
recursively to order the samples. The recursion ends when the reduced text is a few pages long.

Two passes through a priority queue then induce the rest: L-type suffixes from the S-type samples in
ascending order, then S-type from L-type in descending order. Each tuple in the queue carries the
symbols preceding its suffix and its LCP with the previous tuple, so neither pass reads the text.
Each pass uses four bytes per distinct symbol on top of its memory budget.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from swipelake.llm.arrays import changes
from swipelake.llm.external import (
    ExternalPriorityQueue,
    LookaheadReader,
    PagedSequence,
    keys,
    with_row_numbers,
    records,
    sort,
)

LOOKBACK_SYMBOLS = 5

# Tuple columns. Time breaks ties between equal symbols, ordering induced tuples before seeds.
_TIME, _SYMBOL, _PREVIOUS = 0, 1, 2
_POSITION, _COMMON, _RUN = range(
    _PREVIOUS + LOOKBACK_SYMBOLS, _PREVIOUS + LOOKBACK_SYMBOLS + 3
)
_PRECEDING_SYMBOLS = slice(_PREVIOUS, _POSITION)
_SEED_TIME_BASE = np.int32(-(2**31))
# Sentinel for symbols before the nearest sample. Negating it in int32 leaves it unchanged.
_UNKNOWN = np.int32(-(2**31))

# Sample columns: a code and run length per substring symbol, then preceding symbols and position.
_SUBSTRING_LENGTH = LOOKBACK_SYMBOLS + 1
_CODES = slice(0, _SUBSTRING_LENGTH)
_RUNS = slice(_SUBSTRING_LENGTH, 2 * _SUBSTRING_LENGTH)
_TAIL = slice(2 * _SUBSTRING_LENGTH, None)

_MAX_TUPLES_PER_STEP = 8192
_BASE_CASE_PAGES = 16


def sort_suffixes(
    text: PagedSequence, alphabet_size: int, max_lcp: int
) -> PagedSequence:
    """Return the sorted suffixes as (position, LCP with the previous suffix up to ``max_lcp``).

    The text must have at least 2 and fewer than 2 ** 31 symbols, all below ``alphabet_size``,
    and end with a zero sentinel that appears nowhere else.
    """
    workspace, length = text.workspace, text.rows
    if not 2 <= length < 2**31:
        raise ValueError(f"Cannot sort the suffixes of a text of {length} symbols.")
    samples = PagedSequence(
        workspace,
        _extract_samples(
            PagedSequence(workspace, _classify_suffixes(text.backwards())).backwards()
        ),
    )
    ranked, num_names = _rank_substrings(samples, alphabet_size)
    if num_names == samples.rows:
        order = (
            records(block[:, 1], np.zeros(len(block), np.int32)) for block in ranked
        )
    else:
        reduced_text = (block[:, 0] for block in sort(workspace, ranked))
        if len(ranked.pages) > _BASE_CASE_PAGES:
            order = sort_suffixes(
                PagedSequence(workspace, reduced_text), num_names, max_lcp
            )
        else:
            order = [_sort_in_memory(np.concatenate(list(reduced_text)), max_lcp)]
    seeds = PagedSequence(
        workspace, _build_seeds(samples, PagedSequence(workspace, order), max_lcp)
    )
    s_seeds = PagedSequence(
        workspace, _assign_seed_times(block[block[:, _TIME] == 1] for block in seeds)
    )
    l_lookback = PagedSequence(
        workspace, (block[block[:, _TIME] == 0, _PRECEDING_SYMBOLS] for block in seeds)
    )
    s_lookback = PagedSequence(
        workspace, (-block[:, _PRECEDING_SYMBOLS] for block in s_seeds.backwards())
    )
    del samples, ranked, order, seeds

    ascending_pass = _induce(
        ExternalPriorityQueue(workspace, s_seeds),
        LookaheadReader(l_lookback),
        alphabet_size,
        max_lcp,
    )
    del s_seeds
    l_suffixes = PagedSequence(
        workspace, (block[block[:, _TIME] >= 0] for block in ascending_pass)
    ).backwards()
    negated_seeds = PagedSequence(
        workspace, _assign_seed_times(_negate_symbols(_shift_lcp(l_suffixes, _COMMON)))
    )
    descending_pass = _induce(
        ExternalPriorityQueue(workspace, negated_seeds),
        LookaheadReader(s_lookback),
        alphabet_size,
        max_lcp,
    )
    del negated_seeds
    suffixes = (
        records(block[:, _POSITION] % length, block[:, _COMMON])
        for block in descending_pass
    )
    return PagedSequence(
        workspace, _shift_lcp(PagedSequence(workspace, suffixes).backwards(), 1)
    )


def _sort_in_memory(names: np.ndarray, max_lcp: int) -> np.ndarray:
    """Sort the base case by prefix doubling; ``ranks[k]`` ranks prefixes of length ``2 ** k``."""
    order, ranks = np.argsort(names), [names]
    while ranks[-1][order[-1]] < len(names) - 1:
        shifted_ranks = ranks[-1].take(order + (1 << len(ranks) - 1), mode="clip")
        rank_pairs = keys(records(shifted_ranks, ranks[-1][order]))
        permutation = rank_pairs.argsort(kind="stable")
        order = order[permutation]
        ranks.append(np.empty_like(names))
        ranks[-1][order] = np.cumsum(changes(rank_pairs[permutation])) - 1
    lcp = np.zeros_like(order)
    for level, rank in reversed(list(enumerate(ranks[: max_lcp.bit_length()]))):
        lcp[1:] += (rank[order[1:] + lcp[1:]] == rank[order[:-1] + lcp[1:]]) << level
    return records(order, np.minimum(lcp, max_lcp))


def _classify_suffixes(reversed_text: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield each position's code (``2 * symbol + is_s_type``) and run length, in reverse order."""
    last_symbol = 0
    last_is_s_type = True
    last_run_length = 0
    for symbols in reversed_text:
        next_symbols = np.append(last_symbol, symbols[:-1])
        offsets = np.arange(len(symbols))
        run_ends = np.maximum.accumulate(np.where(symbols != next_symbols, offsets, -1))
        is_s_type = np.append(symbols < next_symbols, last_is_s_type)[run_ends]
        run_lengths = offsets - run_ends + np.where(run_ends < 0, last_run_length, 1)
        last_symbol = symbols[-1]
        last_is_s_type = is_s_type[-1]
        last_run_length = run_lengths[-1]
        yield records(2 * symbols + is_s_type, run_lengths)


def _extract_samples(classified: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the samples in text order. The text is treated as cyclic, so a zero precedes it."""
    padding = np.ones((LOOKBACK_SYMBOLS, 2), np.int32)
    buffer = padding
    start = -LOOKBACK_SYMBOLS
    last_lms = 0
    offsets = np.arange(_SUBSTRING_LENGTH)
    for block in chain(classified, [padding]):
        buffer = np.concatenate([buffer, block])
        codes = buffer[:, 0].copy()
        positions = np.arange(start, start + len(buffer))
        is_lms = np.append(False, codes[1:] & ~codes[:-1] & 1).astype(bool)
        lms_positions = np.maximum.accumulate(np.where(is_lms, positions, last_lms))
        boundaries = np.flatnonzero((positions - lms_positions) % LOOKBACK_SYMBOLS == 0)
        interior = np.flatnonzero(
            (boundaries >= LOOKBACK_SYMBOLS)
            & (boundaries < len(buffer) - LOOKBACK_SYMBOLS)
        )
        sample_idx = boundaries[interior, None]
        lookahead_idx = sample_idx + offsets
        lookback_idx = sample_idx - offsets[1:]
        substrings = np.where(
            lookahead_idx <= boundaries[interior + 1, None], codes[lookahead_idx], 0
        )
        prev_symbols = np.where(
            lookback_idx >= boundaries[interior - 1, None],
            codes[lookback_idx] >> 1,
            _UNKNOWN,
        )
        prev_symbols[positions[sample_idx[:, 0]] == 0, 1:] = _UNKNOWN
        if len(sample_idx):
            yield records(
                substrings,
                buffer[:, 1][lookahead_idx],
                prev_symbols,
                positions[sample_idx],
            )
        consumed = max(len(buffer) - 2 * LOOKBACK_SYMBOLS, 0)
        buffer = buffer[consumed:]
        start = start + consumed
        last_lms = lms_positions[consumed]


def _rank_substrings(
    samples: PagedSequence, alphabet_size: int
) -> tuple[PagedSequence, int]:
    """Return (name, sample index) rows sorted by substring, and the number of distinct names.

    Each sort pass refines the names using as many more codes as fit alongside them in the key.
    """
    workspace, radix, num_names, codes_ranked = (
        samples.workspace,
        2 * alphabet_size,
        1,
        0,
    )
    rows = (
        records(0 * sample_idx, sample_idx, block[:, _CODES], sample_idx, sample_idx)
        for sample_idx, block in with_row_numbers(samples)
    )

    def pack_sort_keys(
        blocks: Iterable[np.ndarray], columns: range
    ) -> Iterator[np.ndarray]:
        for block in map(np.array, blocks):
            key = block[:, 0].astype(np.int64)
            for column in columns:
                key = key * radix + block[:, 2 + column]
            keys(block)[:] = key
            yield block

    def assign_names(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        last_key, last_name = -1, -1
        for block in blocks:
            new_names = last_name + np.cumsum(
                np.diff(keys(block), prepend=last_key) != 0
            )
            last_key = keys(block)[-1]
            last_name = new_names[-1]
            block[:, 0], block[:, 1] = new_names, block[:, -1]
            yield block if codes_ranked < _SUBSTRING_LENGTH else block[:, :2]

    while codes_ranked < _SUBSTRING_LENGTH:
        codes_per_key = max(
            count
            for count in range(_SUBSTRING_LENGTH - codes_ranked + 1)
            if num_names * radix**count < 2**63
        )
        sorted_blocks = sort(
            workspace,
            pack_sort_keys(rows, range(codes_ranked, codes_ranked + codes_per_key)),
        )
        codes_ranked += codes_per_key
        rows = PagedSequence(workspace, assign_names(sorted_blocks))
        num_names = int(next(rows.backwards())[0, 0]) + 1
    return rows, num_names


def _build_seeds(
    samples: PagedSequence, order: PagedSequence, max_lcp: int
) -> Iterator[np.ndarray]:
    """Yield the samples' tuples in sorted order, with time set to 1 for S-type and 0 for L-type.

    The LCP of adjacent samples covers the substrings that matched in the recursion, plus the
    common prefix of the first mismatched pair.
    """

    def iter_sample_indices() -> Iterator[np.ndarray]:
        last_idx = 0
        for block in order:
            sample_idx, reduced_lcp = block.T
            yield records(
                sample_idx,
                sample_idx + reduced_lcp,
                np.append(last_idx, sample_idx[:-1]) + reduced_lcp,
            ).ravel()
            last_idx = sample_idx[-1]

    reader = LookaheadReader(samples.gather(iter_sample_indices()))
    for block in order:
        triples = reader.read(3 * len(block))
        current, mismatch, prev_mismatch = (triples[part::3] for part in range(3))
        offset = (mismatch[:, _CODES] != prev_mismatch[:, _CODES]).argmax(axis=1)
        rows = np.arange(len(current))
        # The LCP of L-type and S-type suffixes with the same first symbol is the shorter run.
        same_symbol = mismatch[rows, offset] >> 1 == prev_mismatch[rows, offset] >> 1
        run_length = np.minimum(
            mismatch[:, _RUNS][rows, offset], prev_mismatch[:, _RUNS][rows, offset]
        )
        lcp = np.minimum(
            mismatch[:, -1] - current[:, -1] + offset + same_symbol * run_length,
            max_lcp,
        )
        yield records(
            current[:, 0] & 1,
            current[:, 0] >> 1,
            current[:, _TAIL],
            lcp,
            current[:, _SUBSTRING_LENGTH],
        )


def _assign_seed_times(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    for row_numbers, block in with_row_numbers(blocks):
        block[:, _TIME] = _SEED_TIME_BASE + row_numbers
        yield block


def _negate_symbols(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Negate the symbols so the descending pass can run as an ascending one."""
    for block in blocks:
        block[:, _SYMBOL:_POSITION] *= -1
        yield block


def _shift_lcp(
    reversed_blocks: Iterable[np.ndarray], column: int
) -> Iterator[np.ndarray]:
    """Shift the LCP column of reversed rows so each value refers to the previous row again."""
    last_lcp = 0
    for block in reversed_blocks:
        shifted = np.array(block, order="C")
        shifted[0, column], shifted[1:, column], last_lcp = (
            last_lcp,
            block[:-1, column],
            block[-1, column],
        )
        yield shifted


def _induce(
    queue: ExternalPriorityQueue,
    lookback: LookaheadReader,
    alphabet_size: int,
    max_lcp: int,
) -> Iterator[np.ndarray]:
    """Yield the seed tuples and all tuples induced from them, in sorted order.

    Each batch is limited so that no tuple it induces can sort before one of its own. A tuple with
    no preceding symbols left has reached a sample and is refilled from ``lookback``, which holds
    the samples' preceding symbols in the order they are reached.
    """
    lcp_minima = _RangeMinima(max_lcp)
    last_induced = np.zeros(alphabet_size, np.int32)
    current_time = 0
    peek_size = 64
    last_bucket = 2**40
    last_run_length = 0
    while len(front := queue.peek(peek_size)):
        prev_symbols = front[:, _PREVIOUS].copy()
        refill_idx = (prev_symbols == _UNKNOWN).nonzero()[0]
        prev_symbols[refill_idx] = lookback.peek(len(refill_idx))[:, 0]
        threshold = front[:, _SYMBOL] - (front[:, _TIME] >= 0)
        can_induce = prev_symbols > threshold
        min_induced = np.minimum.accumulate(
            np.where(can_induce, prev_symbols, alphabet_size)
        )
        batch_size = 1 + np.count_nonzero(min_induced[:-1] > threshold[1:])
        batch = queue.pop(batch_size)
        refill_idx = refill_idx[: refill_idx.searchsorted(batch_size)]
        if len(refill_idx):
            batch[refill_idx, _PRECEDING_SYMBOLS] = lookback.read(len(refill_idx))
        peek_size = min(
            (
                2 * peek_size
                if batch_size == peek_size
                else (peek_size + 3 * batch_size) // 2
            ),
            _MAX_TUPLES_PER_STEP,
        )

        # Each symbol has adjacent buckets for induced and seed tuples. Set the LCP at their starts.
        buckets = np.concatenate([[last_bucket], keys(batch) >> 31])
        run_lengths = np.concatenate([[last_run_length], batch[:, _RUN]])
        bucket_starts = (buckets[1:] != buckets[:-1]).nonzero()[0]
        same_symbol = buckets[bucket_starts] ^ buckets[1:][bucket_starts] == 1
        shared_run = np.minimum(
            np.minimum(run_lengths[bucket_starts], run_lengths[1:][bucket_starts]),
            max_lcp,
        )
        batch[bucket_starts, _COMMON] = same_symbol * shared_run
        last_bucket = buckets[-1]
        last_run_length = run_lengths[-1]
        lcp_minima.extend(batch[:, _COMMON], current_time)

        if len(parent_idx := can_induce[:batch_size].nonzero()[0]):
            new_keys = (prev_symbols[parent_idx].astype(np.int64) << 32) + (
                parent_idx + current_time
            )
            new_keys.sort()
            times = new_keys & 0xFFFFFFFF
            symbols = new_keys >> 32
            induced = batch.take(times - current_time, axis=0)
            induced[:, _RUN] = induced[:, _RUN] * (induced[:, _SYMBOL] == symbols) + 1
            induced[:, _SYMBOL : _POSITION - 1] = induced[:, _PRECEDING_SYMBOLS]
            induced[:, _TIME], induced[:, _POSITION - 1] = times, _UNKNOWN
            induced[:, _POSITION] -= 1
            # The LCP of consecutive induced tuples with the same symbol is 1 + their parents' LCP.
            prev_times = last_induced[symbols]
            np.copyto(
                prev_times[1:], induced[:-1, _TIME], where=symbols[1:] == symbols[:-1]
            )
            last_induced[symbols] = times
            induced[:, _COMMON] = (
                np.minimum(lcp_minima.between(prev_times, times), max_lcp - 1) + 1
            )
            queue.push(induced)
        current_time += batch_size
        yield batch


class _RangeMinima:
    """Range minimum queries on an append-only sequence, for ranges ending in the latest batch.

    For earlier batches, it stores only the last index holding a value <= v, for each v up to
    ``max_value``.
    """

    def __init__(self, max_value: int):
        self.last_at_most = np.full(max_value + 1, -1)
        self.values = np.zeros(1, np.min_scalar_type(max_value))
        self.start = 0

    def extend(self, values: np.ndarray, start: int) -> None:
        self.last_at_most[self.values[:-1]] = np.arange(self.start, start)
        np.maximum.accumulate(self.last_at_most, out=self.last_at_most)
        self.values, self.start = np.empty(len(values) + 1, self.values.dtype), start
        self.values[:-1] = values

    def between(
        self, start_exclusive: np.ndarray, end_inclusive: np.ndarray
    ) -> np.ndarray:
        bounds = np.empty(2 * len(start_exclusive), np.int64)
        bounds[0::2], bounds[1::2] = (
            np.maximum(start_exclusive, self.start - 1),
            end_inclusive,
        )
        batch_minima = np.minimum.reduceat(self.values, bounds - (self.start - 1))[0::2]
        return np.minimum(
            batch_minima, self.last_at_most.searchsorted(start_exclusive, "right")
        )
