import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from swipelake.domain import TRANSACTION_COLUMNS
from swipelake.ledger.store import JobLedger
from swipelake.plans import queries
from swipelake.plans.job_sources import TableSource
from swipelake.plans.reporting import report_on_raw_files, report_on_waiting_jobs
from swipelake.reports import bundle, job_bundles
from swipelake.reports.job_bundles import publish_job_bundles, read_job_manifests
from swipelake.sources.dataset import read_transactions
from swipelake.sources.versioned import VersionedTable
from tests import awkward, brute_force
from tests.builders import (
    HEADER,
    make_csv_line,
    data_files,
    make_df,
    load,
    count_table_scans,
    make_txn,
    make_typed_df,
    write_files,
)
from tests.comparison import assert_same_rows
from tests.test_ledger import replay_events


def make_ledger(spark, root: str, **statuses: str) -> JobLedger:
    jobs = [{"job_id": job_id, "status": status} for job_id, status in statuses.items()]
    return JobLedger.create(f"{root}/ledger", make_df(spark, jobs, "job_ledger"))


def test_job_failure_is_isolated_from_rest_of_batch(spark, root):
    ledger = make_ledger(
        spark, root, a="EXTRACTED", bad="EXTRACTED", empty="EXTRACTED", z="CREATED"
    )
    make_typed_df(
        spark, [make_txn(job_id=job) for job in ("a", "bad", "z")]
    ).write.parquet(f"{root}/txns")
    city = F.when(
        F.col("job_id") == "bad", F.raise_error("unreadable block")
    ).otherwise("X")
    txns_df = spark.read.parquet(f"{root}/txns").withColumn("city", city)

    status_counts = report_on_waiting_jobs(
        ledger, lambda _: txns_df, f"{root}/out", jobs_per_wave=2
    )

    assert status_counts == {"TRANSFORMED": 1, "FAILED": 2}
    jobs = {job.job_id: job for job in ledger.jobs().collect()}
    assert bundle.read_manifest(spark, jobs["a"].processed_path).count() == 10
    assert "unreadable block" in jobs["bad"].error_message
    assert "no rows" in jobs["empty"].error_message
    assert jobs["z"].status == "CREATED"
    assert not report_on_waiting_jobs(ledger, lambda _: txns_df, f"{root}/out")


@pytest.mark.parametrize(
    "error", [RuntimeError("no storage"), ConnectionError("no storage")]
)
def test_outage_does_not_mark_jobs_failed(spark, root, error):
    ledger = make_ledger(spark, root, **{f"j{n}": "EXTRACTED" for n in range(50)})
    attempts = []

    def failing_source(claims):
        attempts.append(claims)
        raise error

    with pytest.raises(type(error)):
        report_on_waiting_jobs(ledger, failing_source, f"{root}/out")
    assert len(attempts) <= 2
    assert_same_rows(ledger.jobs().groupBy("status").count(), [("EXTRACTED", 50)])


def test_multiple_batches_scan_source_table_once(spark, awkward_data, root, plans):
    job_ids = awkward.JOB_IDS[:3]
    txns_df = read_transactions(spark, awkward_data)
    ledger = make_ledger(spark, root, **dict.fromkeys(job_ids, "EXTRACTED"))
    report_on_waiting_jobs(
        ledger, TableSource(txns_df, ledger), f"{root}/waves", jobs_per_wave=1
    )
    assert count_table_scans("card_txns", plans) == 1
    publish_job_bundles(txns_df, job_ids, f"{root}/direct")
    assert_same_rows(
        *(
            read_job_manifests(spark, f"{root}/{subdir}")
            for subdir in ("waves", "direct")
        )
    )


def test_jobs_are_read_from_their_own_raw_paths(spark, root):
    write_files(
        root, {"else where/drop/a.csv": [HEADER, make_csv_line(), make_csv_line()]}
    )
    paths = {
        "one": f"{root}/else where/drop/",
        "two": f"file://{root}/else where/drop",
        "no": None,
    }
    jobs = [
        {"job_id": job, "status": "EXTRACTED", "raw_path": path}
        for job, path in paths.items()
    ]
    ledger = JobLedger.create(f"{root}/ledger", make_df(spark, jobs, "job_ledger"))
    assert report_on_raw_files(ledger, f"{root}/out") == {"TRANSFORMED": 2, "FAILED": 1}
    totals_df = read_job_manifests(spark, f"{root}/out/bundles").select(
        "job_id", "total_rows"
    )
    assert_same_rows(totals_df.distinct(), [("one", 2), ("two", 2)])


def test_raw_path_reports(spark, any_data):
    files, expected = {}, []
    for line in load(any_data, "landing_lines"):
        files.setdefault(line["file_path"], {})[line["line_no"]] = line["line_text"]
    for job_id, _, status, raw_path, *_ in replay_events(any_data)[0]:
        pattern = re.escape((raw_path or "").rstrip("/")) + r"/[^/_.][^/]*\.csv"
        job_files = [
            lines
            for path, lines in files.items()
            if raw_path and re.fullmatch(pattern, path)
        ]
        accepted_files = [lines for lines in job_files if lines.get(1) == HEADER]
        bodies = (
            {n: text for n, text in lines.items() if n != 1} for lines in accepted_files
        )
        rows = [
            row
            for body in bodies
            for row in brute_force.records(TRANSACTION_COLUMNS, body)
        ]
        approved_amount = sum(
            row["txn_amount"] or 0 for row in rows if row["txn_status"] == "Approved"
        )
        failure_checks = {
            "no_path": raw_path is None,
            "no_files": not job_files,
            "no_rows": not rows,
        }
        reason = next((name for name, failed in failure_checks.items() if failed), None)
        if status == "EXTRACTED":
            final_status = "FAILED" if reason else "TRANSFORMED"
            expected.append(
                (
                    job_id,
                    raw_path,
                    len(job_files),
                    len(rows),
                    approved_amount,
                    reason,
                    final_status,
                )
            )
    assert_same_rows(queries.raw_path_reports(spark, any_data), expected)


def test_no_jobs_are_claimed_when_output_is_unwritable(spark, root):
    ledger = make_ledger(spark, root, j1="EXTRACTED")
    write_files(root, {"out": ["a file where the bundles should go"]})
    with pytest.raises(Exception, match="not a directory|Could not make"):
        report_on_waiting_jobs(
            ledger, lambda _: make_typed_df(spark, [make_txn()]), f"{root}/out"
        )
    assert ledger.jobs().first().status == "EXTRACTED"


@pytest.mark.parametrize(
    "owner, step", [(job_bundles, "count_sheets"), (JobLedger, "finish")]
)
def test_restart_completes_interrupted_jobs(spark, root, monkeypatch, owner, step):
    txns_df = make_typed_df(
        spark, [make_txn(job_id=job) for job in ("done", "cut", "cut", "waiting")]
    )
    output_dir = f"{root}/out"
    publish_job_bundles(txns_df, ["done"], output_dir)
    completed_files = data_files(f"{output_dir}/job_id=done")
    ledger = make_ledger(
        spark, root, done="TRANSFORMED", cut="EXTRACTED", waiting="EXTRACTED"
    )

    def simulate_crash(*_):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(owner, step, simulate_crash)
        report_on_waiting_jobs(ledger, lambda _: txns_df, output_dir, jobs_per_wave=1)
    assert ledger.jobs().filter("job_id = 'cut'").first().status == "RUNNING"

    status_counts = report_on_waiting_jobs(
        ledger, lambda _: txns_df, output_dir, take_over=True
    )
    assert status_counts == {"TRANSFORMED": 2}
    assert data_files(f"{output_dir}/job_id=done") == completed_files
    merchant_manifests_df = read_job_manifests(spark, output_dir).filter("sheet_no = 2")
    assert_same_rows(
        merchant_manifests_df.select("job_id", "sheet_rows", "total_rows"),
        [("done", 1, 1), ("cut", 1, 2), ("waiting", 1, 1)],
    )


def test_builds_bundles_from_raw_files_of_extracted_jobs(spark, root):
    files = {
        "job_id=good/a.csv": [HEADER, make_csv_line(), "cut,short"],
        "job_id=good/b.csv": [HEADER, make_csv_line()],
        "job_id=renamed/a.csv": [HEADER.replace("city", "town"), make_csv_line()],
        "job_id=unpublished/a.csv": ["half a head"],
    }
    write_files(f"{root}/raw", files)
    pending_jobs = dict.fromkeys(["good", "renamed", "missing"], "EXTRACTED")
    ledger = make_ledger(spark, root, **pending_jobs, unpublished="CREATED")

    status_counts = report_on_raw_files(ledger, f"{root}/out", f"{root}/raw")
    assert status_counts == {"TRANSFORMED": 1, "FAILED": 2}
    assert [path.name for path in Path(root, "out/bundles").glob("job_id=*")] == [
        "job_id=good"
    ]
    assert_same_rows(
        VersionedTable.open(spark, f"{root}/out/quarantine")
        .read()
        .select("job_id", "line_no"),
        [("good", 3), ("renamed", 1), ("renamed", 2)],
    )
    assert_same_rows(
        VersionedTable.open(spark, f"{root}/out/intake").read(),
        [("good", 2, 0, 20), ("renamed", 0, 1, 0)],
    )
    assert not report_on_raw_files(ledger, f"{root}/out", f"{root}/raw")


def test_landing_to_reports(spark, any_data):
    events = sorted(load(any_data, "job_events"), key=lambda event: event["event_seq"])
    latest_statuses = {event["job_id"]: event["status"] for event in events}
    files = list(brute_force.data_files(any_data))
    expected = []
    for job_id in (
        job_id for job_id, status in latest_statuses.items() if status == "EXTRACTED"
    ):
        job_files = [(header, body) for _, job, header, body in files if job == job_id]
        accepted_files = [
            file for file in job_files if tuple(file[0]) == TRANSACTION_COLUMNS
        ]
        rows = [row for file in accepted_files for row in brute_force.records(*file)]
        declines = [row for row in rows if row["txn_status"] == "Declined"]
        high_value_categories = [
            row["merch_cat"] for row in declines if (row["txn_amount"] or 0) >= 50000.5
        ]
        daily_declines = Counter(
            (row["card_number"], str(row["txn_datetime"])[:10]) for row in declines
        )
        expected.append(
            (
                job_id,
                len(accepted_files),
                len(job_files) - len(accepted_files),
                len(rows),
                sum(
                    category in ("Travel", "Dining")
                    for category in high_value_categories
                ),
                sum(count > 3 for count in daily_declines.values()),
                sum(
                    row["txn_amount"] or 0
                    for row in rows
                    if row["txn_status"] == "Approved"
                ),
                "TRANSFORMED" if rows else "FAILED",
            )
        )
    assert_same_rows(queries.landing_to_reports(spark, any_data), expected)
