"""Idempotency tests: a rerun with the same root skips completed work and gives the same result."""

from pathlib import Path

import pytest

from swipelake.catalog import get_all_queries
from swipelake.warehouse.star import StarSchema
from tests.builders import data_files
from tests.comparison import assert_same_rows, collect_rows

QUERIES = get_all_queries()


@pytest.mark.parametrize(
    "name",
    [
        "csv_ingest",
        "schema_evolution_load",
        "transformation_job",
        "transaction_status_upsert",
        "stream_fraud_alerts",
        "stream_deduplicate",
    ],
)
def test_rerun_writes_no_new_files(spark, awkward_data, root, name):
    first_rows = collect_rows(QUERIES[name](spark, awkward_data, root=root))
    files_before = data_files(root)
    assert first_rows and files_before
    assert_same_rows(QUERIES[name](spark, awkward_data, root=root), first_rows)
    assert data_files(root) == files_before


@pytest.mark.parametrize(
    "name, unchanged",
    [
        ("failed_job_rollback", ["billing_cycle", "rows_after", "amount_after"]),
        ("incremental_load_by_date", ["txn_date", "job_count", "total_amount"]),
        (
            "incremental_merchant_performance",
            ["merch_name", "total_txns", "total_revenue"],
        ),
        ("landing_to_reports", None),
    ],
)
def test_incremental_rerun_creates_no_new_commits(
    spark, awkward_data, root, name, unchanged
):
    first_df = QUERIES[name](spark, awkward_data, root=root)
    files_before = data_files(root)
    commits_before = set(Path(root).rglob("commit.json"))
    second_df = QUERIES[name](spark, awkward_data, root=root)
    assert (data_files(root), set(Path(root).rglob("commit.json"))) == (
        files_before,
        commits_before,
    )
    assert_same_rows(
        second_df.select(unchanged or "*"),
        first_df.select(unchanged) if unchanged else [],
    )


def test_warehouse_reload_creates_new_fact_table_version(spark, awkward_data, root):
    for _ in range(2):
        QUERIES["star_schema_load"](spark, awkward_data, root=root)
    assert StarSchema(spark, root).facts().version == 2


def test_consecutive_claims_return_disjoint_jobs(spark, awkward_data, root):
    first_ids, second_ids = (
        {
            row.job_id
            for row in QUERIES["ledger_claim"](spark, awkward_data, root=root).collect()
        }
        for _ in range(2)
    )
    assert len(first_ids) == len(second_ids) == 5 and not first_ids & second_ids
