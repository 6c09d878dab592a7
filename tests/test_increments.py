"""Check that incremental writes scale with batch size, even for late rows or outlier timestamps."""

from datetime import datetime

from swipelake.sources.dataset import read_table, cast_transaction_types
from swipelake.sources.versioned import VersionedTable
from swipelake.streaming import bursts, ingestion
from swipelake.warehouse.redeliveries import merge_statuses
from tests.builders import make_declined_txn, load, make_raw_df
from tests.test_streaming import FileFeed

LATE_DECLINES = [
    make_declined_txn(time, job_id="late")
    for time in ("2025-01-01 10:10:00", "1970-01-01 00:00:00")
]


def count_rows_written(
    job, feed: FileFeed, history: list, batch: list, spark, root: str
) -> int:
    feed.arrive(history)
    job.catch_up()
    before = VersionedTable.open(spark, f"{root}/table")
    feed.arrive(batch)
    job.catch_up()
    return VersionedTable.open(spark, before.root).since(before).read().count()


def test_merge_statuses_writes_incrementally(spark, awkward_data, root):
    raw_df, jobs_df = (
        read_table(spark, awkward_data, name) for name in ("card_txns", "job_ledger")
    )
    before = merge_statuses(raw_df, jobs_df, root).changes
    after = merge_statuses(make_raw_df(spark, LATE_DECLINES), jobs_df, root).changes
    assert after.since(before).read().count() == 2


def test_decline_bursts_writes_incrementally(spark, tmp_path, root):
    feed = FileFeed(spark, tmp_path)
    job = bursts.decline_bursts(cast_transaction_types(feed.raw), root)
    history = [
        make_declined_txn(f"2025-{month:02}-01 10:00:00") for month in range(1, 13)
    ]
    history.append(make_declined_txn("2025-01-02 10:00:00"))
    # The batch adds one run of declines and replaces another with a longer run.
    assert count_rows_written(job, feed, history, LATE_DECLINES, spark, root) == 3


def test_job_states_writes_incrementally(spark, awkward_data, tmp_path, root):
    feed = FileFeed(spark, tmp_path, "job_events")
    history = load(awkward_data, "job_events")
    late_event = {**history[0], "event_seq": -1, "event_time": datetime(1970, 1, 1)}
    job = ingestion.job_states(feed.raw, root)
    assert count_rows_written(job, feed, history, [late_event], spark, root) == 1
