"""Streaming tests that feed input in batches and restart the query between batches."""

import os
import time
import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from swipelake.plans.ingestion import Ingested, ingest_folders
from swipelake.sources import job_folders
from swipelake.sources.dataset import (
    TABLES,
    read_table,
    stream_table,
    cast_transaction_types,
)
from swipelake.sources.versioned import VersionedTable
from swipelake.streaming import alerts, bursts, ingestion, reporting
from tests.builders import (
    HEADER,
    make_arrow_table,
    make_csv_line,
    data_files,
    make_declined_txn,
    add_seconds,
    load,
    make_raw_df,
    make_txn,
    write_files,
)
from tests.comparison import assert_same_rows


def backdate(path: Path, years: int = 1) -> None:
    os.utime(path, (time.time() - years * 365 * 86_400,) * 2)


class FileFeed:
    """A streaming source that adds one file per batch, each backdated a year more than the last."""

    def __init__(self, spark, data_dir: Path, table: str = "card_txns"):
        self.schema = TABLES[table]
        self.folder = data_dir / f"{table}.parquet"
        self.folder.mkdir()
        self.raw = stream_table(spark, str(data_dir), table)

    def arrive(self, rows) -> None:
        staging_path = self.folder / ".arriving"
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        backdate(staging_path, years=len(list(self.folder.iterdir())))
        staging_path.rename(self.folder / f"{uuid.uuid4().hex}.parquet")


@pytest.fixture
def feed(spark, tmp_path) -> FileFeed:
    return FileFeed(spark, tmp_path)


@pytest.mark.parametrize("is_committed", [False, True])
@pytest.mark.parametrize("start", [alerts.live_fraud_alerts, bursts.decline_bursts])
def test_crash_around_commit_does_not_double_count(
    feed, root, monkeypatch, start, is_committed
):
    original_commit = VersionedTable.commit

    def failing_commit(table, **metadata):
        if is_committed:
            original_commit(table, **metadata)
        raise OSError("power cut")

    feed.arrive([make_declined_txn("2025-01-01 10:00:00")] * 4)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "commit", failing_commit)
        start(cast_transaction_types(feed.raw), root).catch_up()
    feed.arrive([make_declined_txn("2025-01-01 10:05:00")])
    assert_same_rows(
        start(cast_transaction_types(feed.raw), root)
        .catch_up()
        .select("decline_count"),
        [(5,)],
    )


def test_finalized_day_is_emitted_once_and_ignores_late_data(feed, root):
    def process_batch(*rows):
        feed.arrive(rows)
        return alerts.final_fraud_alerts(
            cast_transaction_types(feed.raw), root
        ).catch_up()

    first_day_txn = make_declined_txn("2025-01-01 10:00:00")
    alert = ("c1", date(2025, 1, 1), 5)
    assert_same_rows(
        process_batch(*[first_day_txn] * 4, make_declined_txn("2025-01-02 23:59:59")),
        [],
    )
    assert_same_rows(
        process_batch(first_day_txn, make_declined_txn("2025-01-03 00:00:00")), [alert]
    )
    assert_same_rows(
        process_batch(*[first_day_txn] * 9, make_declined_txn("2025-02-01 00:00:00")),
        [alert],
    )


def test_late_decline_merges_sessions_across_month_boundary(feed, root):
    start_time = "2025-01-31 23:40:00"
    job = bursts.decline_bursts(cast_transaction_types(feed.raw), root)
    feed.arrive(
        [
            make_declined_txn(start_time),
            make_declined_txn(add_seconds(start_time, 3600)),
        ]
        * 2
    )
    assert job.catch_up().isEmpty()
    feed.arrive(
        [
            make_declined_txn(add_seconds(start_time, 1800)),
            make_declined_txn(add_seconds(start_time, 5401)),
        ]
    )
    expected_burst = (
        "c1",
        datetime(2025, 1, 31, 23, 40),
        datetime(2025, 2, 1, 0, 40),
        5,
        50,
    )
    assert_same_rows(job.catch_up(), [expected_burst])


def test_deduplicates_across_restarts(spark, awkward_data, feed, root):
    rows = load(awkward_data, "card_txns")
    for batch in (rows[::2], [{**row, "job_id": "again"} for row in rows]):
        feed.arrive(batch)
        output_df = ingestion.first_copies(feed.raw, root).catch_up()
    distinct_df = read_table(spark, awkward_data, "card_txns").drop("job_id").distinct()
    assert_same_rows(output_df.drop("job_id"), cast_transaction_types(distinct_df))


def test_bulk_duplicates_are_dropped_before_state_store(feed, root):
    feed.arrive(
        [make_declined_txn("2025-01-01 10:00:00")] * 30_000
        + [make_declined_txn("2025-01-01 11:00:00")]
    )
    job = ingestion.first_copies(feed.raw, root)
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()

    (state_operator,) = query.recentProgress[0].stateOperators
    assert job.read().count() == state_operator.numRowsTotal == 2
    assert state_operator.customMetrics["numDroppedDuplicateRows"] <= 3


def test_job_folders_are_ingested_exactly_once(spark, awkward_data, root):
    # Empty CSV fields are read as null.
    raw_df = read_table(spark, awkward_data, "card_txns").replace("", None)
    raw_root = f"{root}/raw"
    write_files(raw_root, {"stray.csv": ["left here by hand"]})

    def ingest():
        return ingestion.pick_up_jobs(spark, raw_root, f"{root}/typed").catch_up()

    assert ingest().isEmpty()
    job_folders.write_jobs(raw_df, raw_root)
    ingest()
    assert_same_rows(ingest(), cast_transaction_types(raw_df))

    write_files(
        raw_root, {"job_id=007260/more.csv": [HEADER, make_csv_line(city="Later")]}
    )
    backdate(Path(raw_root, "job_id=007260/more.csv"))
    added_df = ingest().exceptAll(cast_transaction_types(raw_df))
    assert_same_rows(added_df.select("job_id", "city"), [("007260", "Later")])


@pytest.mark.parametrize("is_streamed", [True, False])
def test_malformed_and_redelivered_jobs_load_without_duplicates(
    spark, root, is_streamed
):
    raw_root = f"{root}/raw"
    output_path = f"{root}/typed"

    def ingest_and_get_cities():
        if is_streamed:
            return (
                ingestion.pick_up_jobs(spark, raw_root, output_path)
                .catch_up()
                .select("city")
            )
        return (
            ingest_folders(spark, raw_root, output_path)
            .transactions.read()
            .select("city")
        )

    malformed_files = {
        "job_id=a/a.csv": ["odd header"],
        "job_id=b/b.csv": [HEADER, '"cut', make_csv_line()],
    }
    write_files(raw_root, malformed_files)
    for city in ("First", "Second"):
        job_folders.write_jobs(make_raw_df(spark, [make_txn(city=city)] * 3), raw_root)
        assert_same_rows(ingest_and_get_cities(), zip(["X", city, city, city]))
    quarantine_df = (
        Ingested.open(spark, output_path).quarantine.read().select("job_id", "reason")
    )
    assert_same_rows(quarantine_df, [("a", "bad_header"), ("b", "wrong_field_count")])


def test_batch_rebuilds_bundles_only_for_affected_jobs(spark, root):
    def process_and_get_row_counts(new_files: dict):
        write_files(f"{root}/raw", new_files)
        for name in new_files:
            backdate(Path(root, "raw", name), years=name.endswith("b.csv"))
        manifests_df = reporting.report_on_arrivals(
            spark, f"{root}/raw", f"{root}/out"
        ).catch_up()
        return manifests_df.select("job_id", "total_rows").distinct()

    csv_lines = [HEADER, make_csv_line(), make_csv_line()]
    initial_files = {
        "job_id=007/a.csv": csv_lines,
        "job_id=1e3/a.csv": csv_lines,
        "job_id=x/a.csv": ["odd"],
    }
    assert_same_rows(
        process_and_get_row_counts(initial_files), [("007", 2), ("1e3", 2)]
    )
    unaffected_files = data_files(f"{root}/out/bundles/job_id=1e3")
    assert_same_rows(
        process_and_get_row_counts({"job_id=007/b.csv": csv_lines}),
        [("007", 4), ("1e3", 2)],
    )
    assert data_files(f"{root}/out/bundles/job_id=1e3") == unaffected_files


def test_running_stream_publishes_after_each_batch(feed, root):
    job = alerts.city_risk_ranking(cast_transaction_types(feed.raw), root)
    query = job.follow("100 milliseconds")
    try:
        for city, amount, ranking in [
            ("X", "1e6", [("X", 1)]),
            ("Y", "2e6", [("Y", 1), ("X", 2)]),
        ]:
            feed.arrive([make_declined_txn("", city=city, txn_amount=amount)])
            query.processAllAvailable()
            assert_same_rows(job.read().select("city", "risk_rank"), ranking)
    finally:
        query.stop()
