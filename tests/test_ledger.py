import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from swipelake.ledger import store
from swipelake.ledger.store import JobLedger, Outcome
from swipelake.sources.dataset import read_table
from swipelake.sources.versioned import ConcurrentCommitError, VersionedTable
from tests.builders import make_df, load
from tests.comparison import assert_same_rows, collect_rows


def replay_events(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Apply events sequentially and return the resulting ledger rows and rejected inserts."""
    jobs = {job["job_id"]: job for job in load(data_dir, "job_ledger")}
    rejected = []
    events = {event["event_seq"]: event for event in load(data_dir, "job_events")}
    for event_seq, event in sorted(events.items()):
        job = jobs.get(event["job_id"])
        if event["status"] == "CREATED" and job:
            rejected.append((event_seq,))
        elif event["status"] == "CREATED":
            jobs[event["job_id"]] = {
                **{
                    name: event[name]
                    for name in ("job_id", "job_name", "status", "raw_path")
                },
                "processed_path": None,
                "created_at": event["event_time"],
                "updated_at": event["event_time"],
                "error_message": None,
            }
        elif job:
            job["status"], job["error_message"] = (
                event["status"],
                event["error_message"],
            )
            job["updated_at"] = event["event_time"]
            job["processed_path"] = event["processed_path"] or job["processed_path"]
    return [tuple(job.values()) for job in jobs.values()], rejected


def test_batched_and_duplicate_events_match_sequential_replay(
    spark, awkward_data, root
):
    ledger = JobLedger.create(root, read_table(spark, awkward_data, "job_ledger"))
    events_df = read_table(spark, awkward_data, "job_events")
    is_early = F.col("event_seq") < 2_000_000
    for batch_df in (
        events_df.filter(is_early),
        events_df.filter(~is_early),
        events_df.filter(is_early),
        events_df,
    ):
        ledger.apply_events(batch_df)

    expected_jobs, expected_rejected = replay_events(awkward_data)
    assert_same_rows(ledger.jobs(), expected_jobs)
    assert expected_rejected
    assert_same_rows(ledger.rejected_inserts().select("event_seq"), expected_rejected)


def test_job_lifecycle(spark, root):
    ledger = JobLedger(spark, root)
    ledger.register("j1", "feed", "/raw/j1")
    assert ledger.claim() == []
    with pytest.raises(ValueError):
        ledger.register("j1", "feed", "/elsewhere")

    ledger.record(
        [Outcome("j1", "FAILED", "/out/j1", "disk full"), Outcome("unknown", "FAILED")]
    )
    ledger.record([Outcome("j1", "EXTRACTED")])
    assert ledger.claim() == [("j1", "/raw/j1")]
    (job,) = ledger.jobs().collect()
    assert (job.status, job.processed_path, job.error_message) == (
        "RUNNING",
        "/out/j1",
        None,
    )
    assert job.created_at < job.updated_at


@pytest.fixture
def waiting(spark, root):
    past_time = datetime(2020, 1, 1)
    defaults = {"status": "EXTRACTED", "updated_at": past_time}
    jobs = [
        {"job_id": f"j{n:02}", "created_at": past_time if n else None, **defaults}
        for n in range(12)
    ]
    return JobLedger.create(root, make_df(spark, jobs, "job_ledger"))


def test_claim_updates_only_oldest_jobs(waiting):
    before = set(collect_rows(waiting.jobs()))
    assert [claim.job_id for claim in waiting.claim()] == [
        "j01",
        "j02",
        "j03",
        "j04",
        "j05",
    ]
    changed = set(collect_rows(waiting.jobs())) - before
    assert len(changed) == 5 and all(
        job[2] == "RUNNING" and job[6].year > 2020 for job in changed
    )
    assert [claim.job_id for claim in waiting.claim(99)][-2:] == ["j11", "j00"]


def test_concurrent_workers_claim_each_job_exactly_once(spark, waiting):
    with ThreadPoolExecutor(4) as pool:
        claims_by_worker = pool.map(
            lambda _: JobLedger(spark, waiting.root).claim(3), range(4)
        )
        claimed_ids = [claim.job_id for claims in claims_by_worker for claim in claims]
    assert sorted(claimed_ids) == [f"j{n:02}" for n in range(12)]


def test_create_fails_if_ledger_exists(waiting):
    with pytest.raises(ConcurrentCommitError):
        JobLedger.create(waiting.root, waiting.jobs())


def test_status_updates_do_not_rewrite_finished_jobs(spark, waiting):
    waiting.record([Outcome("j00", "TRANSFORMED")])
    before = VersionedTable.open(spark, f"{waiting.root}/jobs")
    waiting.record([Outcome(claim.job_id, "FAILED") for claim in waiting.claim(2)])

    rewritten_df = VersionedTable.open(spark, before.root).since(before).read()
    assert_same_rows(
        rewritten_df.groupBy("status").count(), [("FAILED", 2), ("EXTRACTED", 9)]
    )
    assert waiting.jobs().count() == 12


def test_heartbeat_renews_claims_and_stale_worker_cannot_finish(
    spark, waiting, monkeypatch
):
    monkeypatch.setattr(store, "HEARTBEAT_SECONDS", 0.05)
    (claim,) = waiting.claim(1)
    post_claim_time = F.timestamp_seconds(F.lit(time.time()))
    with waiting.holding_claims():
        time.sleep(0.5)
    waiting.requeue_stalled(seconds=0, now=post_claim_time)
    assert waiting.jobs().filter("status = 'RUNNING'").count() == 1

    waiting.requeue_stalled(seconds=0)
    new_worker = JobLedger(spark, waiting.root)
    outcome = Outcome(claim.job_id, "TRANSFORMED")
    assert new_worker.claim(1) == [claim]
    assert waiting.finish([Outcome(claim.job_id, "FAILED")]) == []
    assert new_worker.finish([outcome]) == [outcome]


def test_requeues_only_stalled_running_jobs(waiting):
    claims = waiting.claim(2)
    waiting.requeue_stalled(seconds=3600)
    assert waiting.jobs().filter("status = 'RUNNING'").count() == 2
    waiting.requeue_stalled(seconds=0)
    assert waiting.claim(2) == claims
