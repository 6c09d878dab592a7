"""Task-local sequences and a priority queue that spill to disk when over a memory budget.

Records are rows of int32 matrices with an even number of columns. The first two columns, read as
one 64-bit integer, form the sort key. Rows are processed in pages so numpy can vectorize the work.
"""

import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyarrow import fs

_MAX_RUNS = 10
_RUNS_PER_MERGE = 7
_PAGES_PER_RUN = 8
_SPARE_ROWS = 256


class Workspace:
    """Keeps up to ``memory_bytes`` of pages in memory and spills the rest to a temp directory."""

    def __init__(self, parent_uri: str, memory_bytes: int):
        self.parent_uri = parent_uri
        self.free = memory_bytes
        self.page_rows = max(memory_bytes >> 12, 64)
        self.system = None
        self.folder = None
        self.pages_spilled = 0

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        if self.folder:
            folder, self.folder = self.folder, None
            self.system.delete_dir(folder)

    def spill(self, rows: np.ndarray) -> str:
        """Write rows to a new spill file and return its path."""
        if self.folder is None:
            self.system, parent = fs.FileSystem.from_uri(self.parent_uri)
            self.folder = f"{parent}/spill-{uuid.uuid4().hex}"
            self.system.create_dir(self.folder)
        self.pages_spilled += 1
        path = f"{self.folder}/{self.pages_spilled}"
        with self.system.open_output_stream(path) as sink:
            sink.write(rows.tobytes())
        return path


class _Page:
    """Rows held in memory or in a spill file, released when the last reference is dropped."""

    def __init__(self, workspace: Workspace, rows: np.ndarray):
        self.workspace, self.shape = workspace, rows.shape
        self.rows, self.path = None, None
        if rows.nbytes <= workspace.free:
            self.rows = rows if rows.base is None else rows.copy()
            workspace.free -= rows.nbytes
        else:
            self.path = workspace.spill(rows)

    def load(self) -> np.ndarray:
        if self.rows is not None:
            return self.rows
        with self.workspace.system.open_input_stream(self.path) as source:
            return np.frombuffer(source.read(), np.int32).reshape(self.shape)

    def __del__(self) -> None:
        if self.rows is not None:
            self.workspace.free += self.rows.nbytes
        elif self.path and self.workspace.folder:
            self.workspace.system.delete_file(self.path)


class PagedSequence:
    """A write-once sequence of rows that can be scanned forwards or backwards."""

    def __init__(self, workspace: Workspace, blocks: Iterable[np.ndarray]):
        self.workspace = workspace
        self.pages = [
            _Page(workspace, rows) for rows in rebatch(blocks, workspace.page_rows)
        ]
        self.rows = sum(page.shape[0] for page in self.pages)

    def __iter__(self) -> Iterator[np.ndarray]:
        """Iterate over the pages. If the sequence is no longer referenced, free each once read."""
        return _load_pages(deque(self.pages))

    def backwards(self) -> Iterator[np.ndarray]:
        """Iterate over the rows in reverse order, one page at a time."""
        return (rows[::-1] for rows in _load_pages(deque(reversed(self.pages))))

    def gather(self, indices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Look up rows by index. A spilled sequence takes one scan between two external sorts."""
        if all(page.rows is not None for page in self.pages):
            all_rows = np.concatenate(list(self))
            return (all_rows.take(block, axis=0) for block in indices)

        def fetch_rows() -> Iterator[np.ndarray]:
            requests = (
                records(request_ids, block)
                for request_ids, block in with_row_numbers(indices)
            )
            for block in sort(self.workspace, requests):
                page_ids, offsets = np.divmod(block[:, 1], self.workspace.page_rows)
                for page_id in np.unique(page_ids):
                    request_ids, rows = (
                        block[page_ids == page_id, 0],
                        self.pages[page_id].load(),
                    )
                    yield records(
                        request_ids, request_ids, rows[offsets[page_ids == page_id]]
                    )

        return (block[:, 2:] for block in sort(self.workspace, fetch_rows()))


class LookaheadReader:
    """A buffered reader over a sequence of blocks that can look ahead any number of rows."""

    def __init__(self, blocks: Iterable[np.ndarray]):
        self.blocks = iter(blocks)
        self.ahead = next(self.blocks, np.zeros((0, 2), np.int32))

    def peek(self, rows: int) -> np.ndarray:
        """Return the next ``rows`` rows without consuming them, or fewer at the end of input."""
        while len(self.ahead) < rows and (block := next(self.blocks, None)) is not None:
            self.ahead = np.concatenate([self.ahead, block])
        return self.ahead[:rows]

    def read(self, rows: int) -> np.ndarray:
        """Consume and return the rows that ``peek`` would return."""
        batch, self.ahead = self.peek(rows), self.ahead[rows:]
        return batch


class _SortedRun(LookaheadReader):
    """A reader over a sorted run, where ``left`` is the number of unread records."""

    def __init__(self, sequence: PagedSequence):
        super().__init__(sequence)
        self.left = sequence.rows


class ExternalPriorityQueue:
    """A priority queue with bulk operations (Bingmann, Keh and Sanders, 2015).

    The smallest records are kept sorted in ``front``. Larger ones go to a buffer, which is flushed
    to a sorted run when it is full or ``front`` is empty. Short runs are merged.
    """

    def __init__(self, workspace: Workspace, presorted: PagedSequence | None = None):
        self.workspace = workspace
        self.front = np.zeros((0, 2), np.int32)
        self.buffer, self.buffered = [], 0
        self.runs = [_SortedRun(presorted)] if presorted else []

    def push(self, block: np.ndarray) -> None:
        """Add records, which must be sorted unless ``front`` is empty."""
        if len(self.front) and (
            split := keys(block).searchsorted(keys(self.front)[-1])
        ):
            self.front, block = (
                _merge_blocks([self.front, block[:split]]),
                block[split:],
            )
        self.buffer.append(block)
        self.buffered += len(block)
        if self.buffered >= _PAGES_PER_RUN * self.workspace.page_rows:
            self._flush()

    def peek(self, rows: int) -> np.ndarray:
        """Return up to ``rows`` of the smallest records, sorted; empty only if the queue is."""
        target_size = rows + _SPARE_ROWS
        if len(self.front) == 0:
            self._flush()
            self.front = _pop_smallest(
                self.runs, min(target_size, self.workspace.page_rows)
            )
        elif len(self.front) > 6 * target_size:
            # Pushing into the front copies all of it, so keep it close to the requested size.
            self.front, overflow = np.split(self.front, [2 * target_size])
            self.push(overflow)
        return self.front[:rows]

    def pop(self, rows: int) -> np.ndarray:
        """Remove and return the records that ``peek`` would return."""
        batch, self.front = self.peek(rows), self.front[rows:]
        return batch

    def _flush(self) -> None:
        if self.buffered:
            self.runs.append(
                _SortedRun(PagedSequence(self.workspace, [_merge_blocks(self.buffer)]))
            )
        self.buffer, self.buffered = [], 0
        if len(self.runs) > _MAX_RUNS:
            self.runs.sort(key=lambda run: run.left)
            shortest_runs = self.runs[:_RUNS_PER_MERGE]
            page_rows = self.workspace.page_rows
            merged = PagedSequence(
                self.workspace,
                _drain_blocks(lambda: _pop_smallest(shortest_runs, page_rows)),
            )
            self.runs[:_RUNS_PER_MERGE] = [_SortedRun(merged)]


def sort(workspace: Workspace, blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Sort records by key with an external merge sort."""
    queue = ExternalPriorityQueue(workspace)
    for block in blocks:
        queue.push(block)
    return _drain_blocks(lambda: queue.pop(workspace.page_rows))


def keys(block: np.ndarray) -> np.ndarray:
    """Return a view of the sort keys: column 1 is the high word, column 0 the unsigned low word."""
    return block.view("<i8")[:, 0]


def records(*columns: np.ndarray) -> np.ndarray:
    """Stack columns and matrices horizontally into int32 records."""
    return np.concatenate(
        [part.reshape(len(part), -1) for part in columns], 1, dtype=np.int32
    )


def with_row_numbers(
    blocks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(row_numbers, block)`` pairs, numbering rows from 0 across all blocks."""
    start = 0
    for block in blocks:
        yield np.arange(start, start + len(block), dtype=np.int32), block
        start += len(block)


def rebatch(blocks: Iterable[np.ndarray], rows: int) -> Iterator[np.ndarray]:
    """Regroup the input into blocks of ``rows`` rows. The last block may be smaller."""
    buffer, remaining = [], rows
    for block in blocks:
        while len(block) >= remaining:
            yield np.concatenate([*buffer, block[:remaining]])
            block = block[remaining:]
            buffer = []
            remaining = rows
        if len(block):
            buffer.append(block)
            remaining -= len(block)
    if buffer:
        yield np.concatenate(buffer)


def _load_pages(pages: deque) -> Iterator[np.ndarray]:
    while pages:
        yield pages.popleft().load()


def _drain_blocks(next_block: Callable[[], np.ndarray]) -> Iterator[np.ndarray]:
    while len(block := next_block()):
        yield block


def _merge_blocks(blocks: list[np.ndarray]) -> np.ndarray:
    combined = np.concatenate(blocks)
    return combined.take(keys(combined).argsort(kind="stable"), axis=0)


def _pop_smallest(runs: list[_SortedRun], rows: int) -> np.ndarray:
    """Pop and merge records from all runs, up to the smallest of their ``rows``-th keys."""
    runs[:] = [run for run in runs if run.left]
    heads = [keys(run.peek(rows)) for run in runs]
    boundary_keys = (head[-1] for head, run in zip(heads, runs) if run.left > rows)
    cutoff_key = min(boundary_keys, default=np.iinfo(np.int64).max)
    parts = []
    for head, run in zip(heads, runs):
        parts.append(run.read(head.searchsorted(cutoff_key, "right")))
        run.left -= len(parts[-1])
    return _merge_blocks(parts) if parts else np.zeros((0, 2), np.int32)
