import os
import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swipelake.llm import queries, tokens
from swipelake.llm.bin_completion import assign_bins, pack_best_fit
from swipelake.llm.packing import assemble_sequences, tokenize_into_chunks, pack_chunks
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)

SNIPPETS = [*"aZ7.'<| \n\t\réß中😀 \u0085 \x1c\0", "'s", "'ll", "the", "<|endoftext|>"]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@cache
def loaded(name: str = "byte_bpe_50k.json") -> tuple[Tokenizer, tokens.Encoder]:
    path = tokenizer_path(name)
    return Tokenizer.from_file(path), tokens.Encoder(Path(path).read_text("utf-8"))


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*loaded()[0].encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        stops = range(len(token_ids), 0, -capacity)[::-1]
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    stop - start,
                    token_ids[start:stop].tobytes(),
                )
            )
    return chunks


def min_bin_count(sizes: list[int], capacity: int) -> int:
    best = [(1, 0)]
    for mask in range(1, 1 << len(sizes)):
        prev_states = [
            (*best[mask ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if mask >> n & 1
        ]
        best.append(
            min(
                (bins, load + s) if load + s <= capacity else (bins + 1, s)
                for bins, load, s in prev_states
            )
        )
    return best[-1][0]


def sequence_lengths(placements: list[tuple]) -> list[int]:
    """Return sequence lengths from (sequence_id, offset, length) rows, asserting contiguity."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(SNIPPETS), max_size=25).map("".join), min_size=1)
)
def test_cached_token_ids_match_reference_tokenizer(name, texts):
    tokenizer, encoder = loaded(name)
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_small_cache_does_not_change_token_ids(monkeypatch):
    tokenizer = loaded()[0]
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokens, "_CACHE_IDS", 2000)
    encoder = tokens.Encoder(tokenizer.to_str())
    rng = random.Random(12)
    for text in (generate_text(rng, size, "bb") for size in (100, 100, 100, 900, 100)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_bin_completion_finds_optimal_packings_that_best_fit_misses():
    rng, num_improved = np.random.default_rng(0), 0
    for _ in range(250):
        sizes = rng.integers(rng.choice([1, 20]), rng.choice([45, 60, 101]), 10)
        loads = np.bincount(assign_bins(sizes, 100, max_steps=10**6), sizes)
        assert loads.max() <= 100 and len(loads) == min_bin_count(sizes.tolist(), 100)
        num_improved += len(loads) < len(
            pack_best_fit(np.bincount(sizes, minlength=101).tolist())
        )
    assert num_improved > 5


@pytest.mark.parametrize("max_steps", [0, 40, 4000])
def test_step_limited_search_is_no_worse_than_best_fit(max_steps):
    sizes = np.append(np.random.default_rng(1).integers(400, 1100, 600), [1] * 3000)
    loads = np.bincount(assign_bins(sizes, 2048, max_steps), sizes)
    assert 0 < loads.min() and loads.max() <= 2048
    assert len(loads) <= len(pack_best_fit(np.bincount(sizes, minlength=2049).tolist()))


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_documents_round_trip_through_packed_sequences(spark, rows):
    chunks_df = tokenize_into_chunks(
        documents(spark, rows), tokenizer_path(), capacity=128
    )
    extra_columns = dict.fromkeys(("row", "number", "shard", "offset"), chunks_df.piece)
    packed_df = pack_chunks(
        chunks_df.withColumns(extra_columns), capacity=128, shard_pieces=300
    )
    sequences = dict(collect_rows(assemble_sequences(packed_df).drop("offsets")))
    unpacked_chunks = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(unpacked_chunks, reference_chunks(rows, 128))
    placements = collect_rows(packed_df.select("sequence_id", "offset", "length"))
    assert all(length <= 128 for length in sequence_lengths(placements))


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length"):
        pack_chunks(spark.range(2047, 2050).toDF("length"))


def test_query_packs_sample_with_near_optimal_sequence_count(spark, sample_data):
    actual = collect_rows(queries.best_fit_packing(spark, sample_data))
    chunks = reference_chunks(load_sample_rows(sample_data), 2048)
    assert_same_rows(
        [row[:5] for row in actual], [(*row[:4], zlib.crc32(row[4])) for row in chunks]
    )
    lengths = sequence_lengths([(*row[5:], row[3]) for row in actual])
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) / 2048 + 2
