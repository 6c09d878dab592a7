import hmac
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from swipelake.sources.dataset import read_table
from swipelake.sources.versioned import VersionedTable
from swipelake.warehouse import cleansing, curated, incremental, queries, redeliveries
from swipelake.warehouse.star import IntegrityError, StarSchema
from tests import awkward, brute_force
from tests.builders import make_df, make_raw_df, make_txn, make_typed_df, write_dataset
from tests.comparison import assert_same_rows, collect_rows


def test_masked_export(spark, any_data):
    secret = "made up for the test"
    spark.conf.set(curated.SECRET_CONFIG_KEY, secret)
    try:
        exported_df = queries.masked_export(spark, any_data)
    finally:
        spark.conf.unset(curated.SECRET_CONFIG_KEY)

    def mask_row(row: dict) -> tuple:
        name = row["person_name"]
        digits = re.sub("[^0-9]", "", row["card_number"] or "")
        key = secret.encode()
        token = (
            None if name is None else hmac.digest(key, name.encode(), "sha256").hex()
        )
        masked_card = digits[-4:].rjust(len(digits), "X") if len(digits) > 4 else None
        unmasked_cols = "card_company txn_datetime merch_name merch_cat txn_amount city txn_status".split()
        return row["job_id"], token, masked_card, *map(row.get, unmasked_cols)

    assert_same_rows(exported_df, map(mask_row, brute_force.transactions(any_data)))


def test_masked_export_requires_secret(spark, sample_data):
    with pytest.raises(ValueError, match="secret"):
        queries.masked_export(spark, sample_data)


def test_curation_cleans_deduplicates_and_records_exclusions(spark, tmp_path, root):
    rows = [
        make_txn(job_id="j2", txn_status="Pending"),
        make_txn(txn_status="approved ", merch_name="M1 #12"),
        make_txn(
            txn_amount="₹10", txn_datetime="2025-01-01T12:00:00", txn_status="Declined"
        ),
        *[make_txn(card_number=None)] * 2,
        make_txn(txn_amount=" n/a"),
        make_txn(job_id="failed"),
    ]
    ledger = [{"job_id": "failed", "status": "FAILED"}]
    merchants = [(1, "m1")]
    data_dir = write_dataset(
        tmp_path, card_txns=rows, job_ledger=ledger, merchant_lines=merchants
    )
    columns = (
        "job_id",
        "card_number",
        "merch_name",
        "txn_amount",
        "txn_status",
        "source_rows",
    )
    assert_same_rows(
        queries.curated_transactions(spark, data_dir, root).select(*columns),
        [
            ("j1", "c1", "m1", 10, "Approved", 3),
            *[("j1", None, "m1", 10, "Approved", 1)] * 2,
        ],
    )
    excluded_df = (
        VersionedTable.open(spark, f"{root}/excluded")
        .read()
        .select("txn_amount", "reasons")
    )
    assert_same_rows(
        excluded_df, [(" n/a", "txn_amount:unreadable"), ("10.00", "failed_job")]
    )


def test_deduplication_does_not_shuffle_unique_rows(spark, shuffled_bytes):
    names = [random.Random(n).randbytes(1000).hex() for n in range(500)]
    rows = [
        make_txn(card_number=f"c{n}", person_name=name) for n, name in enumerate(names)
    ]
    txns_df = make_typed_df(
        spark, [*rows, make_txn(card_number="c0", txn_status="Pending")]
    )
    deduped_df = cleansing._deduplicate_transactions(txns_df).select(
        "person_name", "source_rows"
    )
    assert_same_rows(deduped_df, [(names[0], 2), *((name, 1) for name in names[1:])])
    assert shuffled_bytes() < sum(map(len, names)) / 10


def test_curated_transactions_have_unique_keys(spark, any_data):
    key_cols = ["card_number", "txn_datetime", "merch_name", "txn_amount"]
    keys = collect_rows(
        queries.curated_transactions(spark, any_data).select(key_cols).dropna()
    )
    assert len(set(keys)) == len(keys)


def test_settlement_supersedes_pending_row_regardless_of_arrival_order(spark, root):
    jobs = [("old", datetime(2025, 1, 1)), ("new", datetime(2025, 1, 2))]
    ledger_df = make_df(spark, jobs, "job_id string, created_at timestamp")
    settled_df = make_raw_df(
        spark, [make_txn(job_id="new"), make_txn(job_id="new", txn_amount="n/a")]
    )
    pending_df = make_raw_df(
        spark, [make_txn(job_id="old", txn_status="Pending", txn_amount="1e1")]
    )
    for batch_df in (settled_df, pending_df, settled_df):
        merged = redeliveries.merge_statuses(batch_df, ledger_df, root)

    current_df = merged.current().select("txn_status", "job_id", "deliveries")
    assert_same_rows(current_df, [("Approved", "new", 2)])
    assert_same_rows(merged.quarantine.read().select("txn_amount"), [("n/a",)])
    assert merged.changes.version == merged.quarantine.version == 2


def test_incremental_merge_matches_full_merge(spark, awkward_data, root):
    raw_df, ledger_df = (
        read_table(spark, awkward_data, name) for name in ("card_txns", "job_ledger")
    )
    in_second_batch = F.col("job_id").isin(awkward.JOB_IDS[::2])
    redeliveries.merge_statuses(
        raw_df.filter(~in_second_batch), ledger_df, f"{root}/parts"
    )
    incremental_result = redeliveries.merge_statuses(
        raw_df.filter(in_second_batch), ledger_df, f"{root}/parts"
    )
    full_result = redeliveries.merge_statuses(raw_df, ledger_df, f"{root}/whole")
    assert_same_rows(incremental_result.current(), full_result.current())
    assert_same_rows(
        incremental_result.quarantine.read(), full_result.quarantine.read()
    )


def test_load_by_date_appends_only_new_rows_on_retry(spark, root, monkeypatch):
    initial_rows = [
        make_txn(),
        make_txn(txn_datetime="2025-01-02 00:00:00"),
        make_txn(txn_datetime="never"),
    ]
    combined_df = make_typed_df(spark, [*initial_rows, make_txn(job_id="late")])
    before = incremental.load_by_date(make_typed_df(spark, initial_rows), root)

    def failing_commit(*_, **__):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(VersionedTable, "commit", failing_commit)
        incremental.load_by_date(combined_df, root)
    after = incremental.load_by_date(combined_df, root)

    assert_same_rows(after.since(before).read().select("job_id"), [("late",)])
    assert_same_rows(
        after.read().groupBy("txn_date").count(),
        [(date(2025, 1, 1), 2), (date(2025, 1, 2), 1), (None, 1)],
    )
    assert incremental.load_by_date(combined_df, root).version == after.version


def test_rollback_rewrites_only_partitions_with_failed_jobs(spark, root):
    rows = [
        make_txn(job_id="good", bill_cyc="January"),
        make_txn(job_id="good", bill_cyc="May"),
        make_txn(job_id="bad", bill_cyc="May"),
        make_txn(job_id="bad", bill_cyc=None),
    ]
    ledger_df = make_df(spark, [("bad", "FAILED")], "job_id string, status string")
    before = incremental.load_by_cycle(make_typed_df(spark, rows), root)
    after = incremental.roll_back_failed_jobs(before, ledger_df)

    stored_df = (
        VersionedTable.open(spark, root).read().select("job_id", "billing_cycle")
    )
    assert_same_rows(stored_df, [("good", "January"), ("good", "May")])
    assert_same_rows(after.since(before).read().select("billing_cycle"), [("May",)])
    assert incremental.roll_back_failed_jobs(after, ledger_df).version == after.version


def test_rollback_does_not_rewrite_other_loads_in_same_partition(spark, root):
    incremental.load_by_cycle(make_typed_df(spark, [make_txn(job_id="early")]), root)
    mixed_batch_df = make_typed_df(
        spark, [make_txn(job_id="bad"), make_txn(job_id="beside")]
    )
    before = incremental.load_by_cycle(mixed_batch_df, root)
    ledger_df = make_df(spark, [("bad", "FAILED")], "job_id string, status string")
    after = incremental.roll_back_failed_jobs(before, ledger_df)

    assert_same_rows(after.read().select("job_id"), [("early",), ("beside",)])
    assert_same_rows(after.since(before).read().select("job_id"), [("beside",)])


def test_merchant_totals_count_each_job_once(spark, root):
    initial_rows = [make_txn()]
    new_rows = [make_txn(job_id="j2", txn_amount=None, txn_status="Declined")]
    for rows in (initial_rows, new_rows, initial_rows + new_rows):
        table = incremental.merge_merchant_totals(make_typed_df(spark, rows), root)
    assert_same_rows(table.read(), [("m1", "Grocery", 2, 1, 1, 10)])


def test_surrogate_keys_are_stable_and_orphaned_facts_are_detected(spark, root):
    warehouse = StarSchema(spark, root)
    warehouse.load(make_typed_df(spark, [make_txn(), make_txn(city=None)]))
    before = set(collect_rows(warehouse.dimension("city").read()))
    warehouse.load(
        make_typed_df(spark, [make_txn(city="A"), make_txn(city=""), make_txn()])
    )
    after = collect_rows(warehouse.dimension("city").read())

    assert before < set(after) and len({key for key, _ in after}) == len(after) == 4
    facts_df = warehouse.facts().read()
    assert facts_df.count() == 3
    with pytest.raises(IntegrityError, match="'date': 1"):
        warehouse.check(facts_df.withColumn("date_key", F.lit(19990101)))
