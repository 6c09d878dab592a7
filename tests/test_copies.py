"""Tests that rows without duplicates bypass the deduplication shuffle."""

import random

from pyspark.sql import functions as F

from swipelake.operators import copies
from swipelake.warehouse.redeliveries import deduplicate
from tests.builders import make_df, make_raw_df, make_txn
from tests.comparison import assert_same_rows


def test_shuffles_only_possible_duplicates(spark, shuffled_bytes):
    names = [random.Random(n).randbytes(1000).hex() for n in range(500)]
    rows = [make_txn(person_name=name) for name in names] + [
        make_txn(person_name=names[0], job_id="j0")
    ]
    deduped_df = deduplicate(make_raw_df(spark, rows), make_df(spark, [], "job_ledger"))
    result_df = deduped_df.select("person_name", "first_job_id", "copies")
    assert_same_rows(
        result_df, [(names[0], "j0", 2), *((name, "j1", 1) for name in names[1:])]
    )
    assert shuffled_bytes() < sum(map(len, names)) / 10


def test_undersized_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(copies, "_FILTER_WORDS", 8)
    df = spark.range(1000).select(
        "id", F.nullif(F.col("id") % 900, F.lit(0)).alias("key")
    )
    flagged_ids = {
        row.id
        for row in copies.flag_possible_duplicates(df, ["key"]).collect()
        if row.may_repeat
    }
    assert {*range(100), *range(900, 1000)} < flagged_ids and len(flagged_ids) < 500
