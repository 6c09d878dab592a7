import hashlib
import random
import re
from collections import defaultdict

import duckdb
import pytest

from swipelake.llm import queries
from swipelake.llm.exact_dedup import (
    ExactIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    doc_id_sort_key,
    make_edge_case_rows,
    generate_text,
)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: doc_id_sort_key(row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def corpus() -> list[tuple]:
    """Generate a skewed corpus in which a third of the rows share the same text."""
    rng = random.Random(4)
    texts = [generate_text(rng, 20) for _ in range(150)] + [
        "x y",
        " x y",
        "x y ",
        "x\x0b\x0cy",
    ]
    return [
        (n, rng.choice(texts) if n % 3 else texts[0], "aa", "web") for n in range(900)
    ]


def test_dedup_handles_hash_collisions_and_bucket_splits(spark, root):
    index = ExactIndex(spark, root, bucket_bytes=6000, key_bits=4)
    rows = corpus() + make_edge_case_rows()
    assert_same_rows(index.add(documents(spark, rows)), brute_force_dedup(rows))
    assert len(index.buckets()[1]) > 3
    with pytest.raises(ValueError, match="4 bits"):
        ExactIndex(spark, root).buckets()


def test_incremental_batch_deduplicates_against_index_and_rewrites_only_affected_buckets(
    spark, root
):
    rows = corpus()
    ExactIndex(spark, root, bucket_bytes=4000).add(documents(spark, rows))
    index = ExactIndex(spark, root, bucket_bytes=4000)
    _, before = index.buckets()
    new_rows = [
        (-1, rows[0][1], "aa", "web"),
        (2000, "new", "aa", "web"),
        (2001, "new", None, None),
    ]
    result_df = index.add(documents(spark, new_rows)).drop("text_sha256")
    first_group_size = sum(row[1] == rows[0][1] for row in rows) + 1
    expected = [
        (-1, 0, first_group_size, False),
        (2000, 2000, 2, True),
        (2001, 2000, 2, False),
    ]
    assert_same_rows(result_df, expected)
    version, after = index.buckets()
    assert version == 2 and 1 <= len(before.items() - after.items()) <= 2 < len(before)


def test_drop_exact_duplicates_keeps_one_original_row_per_text(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(collect_rows(deduped_df)) <= set(
        collect_rows(docs_df)
    )
    expected = [row[:1] for row in brute_force_dedup(make_edge_case_rows()) if row[3]]
    assert_same_rows(deduped_df.select("doc_id"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_exact_dedup_query_matches_reference_sql(spark, larger_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{larger_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.DUPLICATE_GROUPS_SQL).fetchall()
    assert_same_rows(queries.exact_dedup(spark, larger_data), expected)
