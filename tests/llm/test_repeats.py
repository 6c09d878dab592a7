import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from swipelake.llm import induced_sorting, queries, repeats
from swipelake.llm.external import PagedSequence, Workspace, keys, sort
from swipelake.llm.induced_sorting import sort_suffixes
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    doc_id_sort_key,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)


def brute_force_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(texts, key=lambda row: doc_id_sort_key(row[0])):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if (
                first_doc_by_window.setdefault(text[start : start + min_length], doc_id)
                != doc_id
            ):
                duplicate_mask[start : start + min_length] = b"x" * min_length
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                deduped,
                [run.span() for run in re.finditer(b"x+", duplicate_mask)],
            )
        )
    return results


def generate_repetitive_symbols(
    rng: random.Random, size: int, alphabet_size: int
) -> list[int]:
    symbols = [1]
    while len(symbols) < size:
        if rng.random() < 0.1:
            symbols += symbols[rng.randrange(len(symbols)) :][:70]
        symbols += [rng.randint(1, alphabet_size)] * rng.choice([1, 1, 1, 2, 13])
    return symbols[:size] + [0]


@pytest.mark.parametrize(
    "memory_bytes, base_case_pages", [(4000, 0), (4000, 2), (1 << 24, 0)]
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path, monkeypatch, memory_bytes, base_case_pages
):
    monkeypatch.setattr(induced_sorting, "_BASE_CASE_PAGES", base_case_pages)
    rng = random.Random(5)
    for size, alphabet_size in [
        (s, a) for s in (1, 2, 9, 150, 1500) for a in (1, 2, 3, 40)
    ]:
        text, max_lcp = generate_repetitive_symbols(
            rng, size, alphabet_size
        ), rng.choice([3, 50, 300])
        with Workspace(tmp_path.as_uri(), memory_bytes) as workspace:
            pages = sort_suffixes(
                PagedSequence(workspace, [np.array(text, np.int32)]),
                alphabet_size + 1,
                max_lcp,
            )
            positions, lcp = np.concatenate(list(pages)).T.tolist()
        expected_positions = sorted(range(len(text)), key=lambda start: text[start:])
        expected_lcp = [
            len(commonprefix([text[a:], text[b:]]))
            for a, b in pairwise(expected_positions)
        ]
        assert positions == expected_positions and lcp == [
            0,
            *np.minimum(expected_lcp, max_lcp),
        ]
    assert (workspace.pages_spilled > 0) == (memory_bytes < 4 * size)
    assert not list(tmp_path.iterdir())


def test_external_sort_handles_input_50x_memory_budget(tmp_path):
    rows = np.random.default_rng(0).integers(-50, 50, (12_000, 2), np.int32)
    with Workspace(tmp_path.as_uri(), rows.nbytes // 50) as workspace:
        sorted_rows = np.concatenate(list(sort(workspace, np.array_split(rows, 70))))
    assert keys(sorted_rows).tolist() == sorted(keys(rows))


def test_anchors_cover_about_ten_windows_on_average():
    text = generate_text(random.Random(0), 20_000).encode()
    runs = repeats._AnchorScheme(50, np.zeros(0, np.uint64)).runs(
        pa.record_batch({"text": [text]})
    )
    assert (
        runs["windows"].sum() == len(text) - 49 and 9.5 < runs["windows"].mean() < 10.5
    )
    assert len(set(runs["anchor"])) == len(runs["anchor"])


@pytest.mark.parametrize("length, memory_bytes", [(50, 1 << 22), (13, 1 << 27)])
def test_substring_dedup_matches_brute_force_across_blocks_and_shards(
    spark, monkeypatch, length, memory_bytes
):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(repeats, "_ANCHORS_PER_SHARD", 30_000)
    monkeypatch.setattr(repeats, "_HOT_SAMPLE_RATE", 0.5)
    rng = random.Random(6)
    boilerplate, texts = generate_text(rng, 14, "cc"), [generate_text(rng, 300)]
    for i in range(150):
        excerpt = rng.choice(texts)[rng.randrange(60) :][
            : rng.choice([49, 50, 51, 400])
        ]
        texts.append(
            generate_text(rng, 5)
            + excerpt
            + boilerplate * (i % 3)
            + generate_text(rng, 5, "bb")
        )
    texts += ["x" * 30, "y" * 30, "x" * 30 + "y" * 30, "a" * 10_000, "own " * 99]
    rows = [(doc_id, text) for doc_id, text in zip(rng.sample(range(500), 500), texts)]
    rows += make_edge_case_rows()
    actual = repeats.remove_duplicate_substrings(
        documents(spark, rows), length, 60_000, memory_bytes
    ).collect()
    actual = [
        (*row[:2], bytes(row.kept), list(map(tuple, row.removed))) for row in actual
    ]
    assert_same_rows(actual, brute_force_repeats(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_documents_shorter_than_window_are_unchanged(spark, rows):
    assert_same_rows(
        repeats.remove_duplicate_substrings(documents(spark, rows)),
        brute_force_repeats(rows, 50),
    )


def test_query_matches_brute_force(spark, sample_data):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, deduped, spans in brute_force_repeats(
            load_sample_rows(sample_data), 50
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, sample_data), expected)
