"""Tests for exporting job batches as CSV sheets and for the end-to-end export workflow."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from swipelake.ledger.store import JobLedger
from swipelake.plans import queries, workflow
from swipelake.reports import job_sheets
from swipelake.reports.bundle import SHEETS, run_reports
from swipelake.sources.dataset import read_transactions
from tests.builders import make_df, make_txn, make_typed_df
from tests.comparison import assert_same_rows


def read_sheet(job_dir: str, sheet_name: str) -> tuple[list[str], list[list[str]]]:
    """Read a sheet's header and rows from its CSV files without using Spark."""
    rows = []
    for path in sorted(Path(job_dir, f"sheet={sheet_name}").glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *file_rows = csv.reader(file, escapechar="\\", doublequote=False)
        rows += file_rows
    return header, rows


def test_sheets_match_reports_in_order_and_keep_header_when_empty(
    spark, sample_data, root
):
    summary_rows = queries.report_sheets_export(spark, sample_data, root).collect()
    jobs_df = JobLedger(spark, f"{root}/ledger").jobs()
    completed_jobs = jobs_df.filter(jobs_df.processed_path.startswith(root)).collect()
    assert len(summary_rows) == 10 * len(completed_jobs) > 0
    job = completed_jobs[0]
    totals = {row.sheet_name: row for row in summary_rows if row.job_id == job.job_id}
    txns_df = read_transactions(spark, sample_data).filter(f"job_id = '{job.job_id}'")
    for name, report_df in run_reports(txns_df).items():
        (header, rows), expected = (
            read_sheet(job.processed_path, name),
            report_df.collect(),
        )
        normalize_order = list if SHEETS[name].ranked_by else sorted
        labels = normalize_order(row[0] or "" for row in expected)
        assert (
            header == report_df.columns
            and normalize_order(row[0] for row in rows) == labels
        )
        assert totals[name][3:6] == (",".join(header), len(rows), len("".join(labels)))
        if sort_col := SHEETS[name].ranked_by:
            metrics = [
                row[sort_col] and Decimal(str(row[sort_col])) for row in expected
            ]
            assert totals[name][6:] == (
                sum(filter(None, metrics)),
                metrics[0],
                metrics[-1],
            )
    assert min(row.sheet_rows for row in totals.values()) == 0


def test_small_sheets_are_written_in_parallel_and_large_sheets_stay_sorted(
    spark, root, monkeypatch
):
    monkeypatch.setattr(job_sheets, "ROWS_PER_FILE", 10, raising=False)
    job_ids = [f"j{n}" for n in range(6)]
    rows = [
        make_txn(job_id="j0", merch_name=f"m{n}", txn_amount=str(n)) for n in range(40)
    ]
    txns_df = make_typed_df(spark, rows + [make_txn(job_id=job) for job in job_ids[1:]])
    paths = job_sheets.publish_job_sheets(txns_df, job_ids, root)

    small_sheet_files = [
        path.name for path in Path(root).rglob("sheet=Payment_Method/*.csv")
    ]
    assert len(small_sheet_files) == len(job_ids) and len(set(small_sheet_files)) > 1
    assert len(list(Path(paths["j0"]).glob("sheet=Merchant_Performance/*.csv"))) > 1
    _, merchant_rows = read_sheet(paths["j0"], "Merchant_Performance")
    assert [row[0] for row in merchant_rows] == [f"m{n}" for n in reversed(range(40))]
    first_job_df = make_df(
        spark, [("j0", paths["j0"])], "job_id string, processed_path string"
    )
    totals_df = job_sheets.check_sheets(spark, root, first_job_df).filter(
        "sheet_no = 2"
    )
    result_df = totals_df.select(
        "sheet_rows", "figure_total", "first_figure", "last_figure"
    )
    assert_same_rows(result_df, [(40, 780, 39, 0)])


def test_no_sheets_are_exported_without_pending_jobs(spark, empty_data):
    assert queries.report_sheets_export(spark, empty_data).collect() == []


def test_workflow_retries_only_failed_stage(spark, sample_data, root, monkeypatch):
    original_publish = workflow.publish_job_sheets
    failures = [OSError("hiccup")]

    def flaky_publish(*args):
        if failures:
            raise failures.pop()
        return original_publish(*args)

    monkeypatch.setattr(workflow, "publish_job_sheets", flaky_publish)
    sheets = queries.extraction_to_sheets(
        spark, sample_data, row_count=2000, root=root
    ).collect()
    txn_counts = {sheet.sheet_name: sheet.covered_txns for sheet in sheets}
    assert [(sheet.status, sheet.total_rows) for sheet in sheets] == [
        ("TRANSFORMED", 2000)
    ] * 10
    assert (
        txn_counts["Merchant_Performance"]
        == txn_counts["Card_Company_Performance"]
        == 2000
    )
    assert (
        sum(
            map(
                txn_counts.get,
                ("Category_Revenue", "Reversal_Impact", "Geographic_Risk"),
            )
        )
        == 2000
    )
    assert (
        txn_counts["Customer_Segments"]
        == txn_counts["Payment_Method"]
        > txn_counts["High_Risk_Txns"]
        > 0
    )
    assert_same_rows(
        workflow.stage_log(spark, root)
        .read()
        .select("stage", "attempt", "error_message"),
        [
            ("extraction", 1, None),
            ("loading", 1, None),
            ("sheets", 1, "OSError: hiccup"),
            ("sheets", 2, None),
        ],
    )


def test_job_fails_when_stage_retries_are_exhausted(spark, root):
    ledger = JobLedger(spark, f"{root}/ledger")
    with pytest.raises(Exception):
        workflow.run_workflow(
            ledger, f"{root}/raw", root, f"{root}/missing.json", {}, attempts=2
        )
    (job,) = ledger.jobs().collect()
    assert job.status == "FAILED" and job.error_message
    assert workflow.stage_log(spark, root).read().count() == 2
