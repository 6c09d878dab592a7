import csv
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from swipelake.reports import bundle, controls, standard
from swipelake.reports.job_bundles import publish_job_bundles
from swipelake.sources.dataset import read_transactions
from tests.builders import (
    data_files,
    make_declined_txn,
    get_physical_plan,
    make_txn,
    make_typed_df,
)
from tests.comparison import assert_same_rows, collect_rows

# Synthetic transactions at the report thresholds. A dash represents null.
EDGE_COLUMNS = (
    "person_name card_company card_number day time merch_name merch_cat txn_amount pay_meth city "
    "bill_cyc txn_status"
).split()
EDGE_CASES = """
p1 A c1 01-01 00:00:00 m1 Travel   50000.49 UPI  X January Declined
p1 A c1 01-01 08:00:00 m1 Travel   50000.50 UPI  X January Declined
p1 A c1 01-01 12:00:00 m1 Dining   99999.99 UPI  X January Declined
p1 A c1 01-01 23:59:59 m1 Health   99999.99 UPI  X January Declined
p1 A c1 01-02 00:00:00 m1 Travel       0.00 UPI  Y January Declined
p2 b c2 02-01 10:00:00 m2 Grocery      1.00 NEFT X March   Approved
p2 b c2 02-01 10:00:00 m2 Grocery      1.01 NEFT X March   Approved
p2 b c2 02-01 11:00:00 m2 Grocery 100000.00 RTGS Y March   Pending
p3 B c3 03-01 10:00:00 m2 Dining  500000.00 -    X April   Approved
p4 A c4 03-02 10:00:00 m2 Dining  500000.01 UPI  Y April   Approved
p4 A c4 03-03 10:00:00 m3 Travel  199999.99 UPI  Y April   Reversed
p4 C c4 03-03 10:00:00 m3 Travel  200000.00 UPI  Y April   Reversed
p5 C c5 -     -        m3 Travel          - UPI  - May     Approved
p5 C c5 05-05 00:00:00 m3 Travel   60000.00 UPI  X May     -
"""


@pytest.fixture(scope="module")
def edge(spark):
    rows = [
        {
            name: None if text == "-" else text
            for name, text in zip(EDGE_COLUMNS, line.split())
        }
        for line in EDGE_CASES.strip().splitlines()
    ]
    return make_typed_df(
        spark,
        [make_txn(**r, txn_datetime=f"2025-{r['day']} {r['time']}") for r in rows],
    )


def test_high_risk_threshold_applies_to_whole_rupees(edge):
    high_risk_df = standard.high_risk_transactions(edge).select("txn_amount")
    assert_same_rows(high_risk_df, [(Decimal("50000.50"),), (Decimal("99999.99"),)])
    assert (
        standard.high_risk_transactions(
            edge, above=99_999, categories=["Health"]
        ).count()
        == 1
    )


def test_merchant_performance(edge):
    assert collect_rows(standard.merchant_performance(edge)) == [
        ("m2", "Dining", 2, 1000000.01, 500000.01, 100.0),
        ("m3", "Travel", 4, 459999.99, 153333.33, 25.0),
        ("m2", "Grocery", 3, 100002.01, 33334.0, 66.667),
        ("m1", "Travel", 3, 100000.99, 33333.66, 0.0),
        ("m1", "Dining", 1, 99999.99, 99999.99, 0.0),
        ("m1", "Health", 1, 99999.99, 99999.99, 0.0),
    ]


def test_customer_segments(edge):
    expected = [
        ("p2", "b", 2.01, 2, 1.01, "Low-Value"),
        ("p3", "B", 500000.0, 1, 500000.0, "Regular"),
        ("p4", "A", 500000.01, 1, 500000.01, "Premium"),
        ("p5", "C", None, 1, None, "Low-Value"),
    ]
    assert_same_rows(standard.customer_segments(edge), expected)


def test_fraud_alerts_group_by_calendar_day(edge):
    assert_same_rows(standard.fraud_alerts(edge), [("c1", date(2025, 1, 1), 4)])
    assert standard.fraud_alerts(edge, above=4).isEmpty()


def test_category_revenue(edge):
    assert collect_rows(standard.category_revenue(edge)) == [
        ("Dining", "Y", 500000.01, 1),
        ("Dining", "X", 500000.0, 1),
        ("Grocery", "Y", 100000.0, 1),
        ("Grocery", "X", 2.01, 2),
        ("Travel", None, None, 1),
    ]


def test_reversal_scores_round_down(edge):
    expected = [("p4", "A", 199999.99, 1, 1), ("p4", "C", 200000.0, 1, 2)]
    assert_same_rows(standard.reversal_impact(edge), expected)


def test_bill_cycle_anomaly(edge):
    expected = [("p1", "January", 5, 300000.97, 60000.19)]
    assert_same_rows(standard.bill_cycle_anomaly(edge, above=3), expected)


def test_null_payment_method_has_null_rate(edge):
    assert collect_rows(standard.payment_method_efficiency(edge)) == [
        (None, 1, 500000, 500000.0, None, None),
        ("UPI", 2, 500000, 500000.01, 10, Decimal("20.00")),
        ("NEFT", 2, 2, 1.01, 2, Decimal("100.00")),
    ]


def test_geographic_risk_score_uses_rounded_mean(spark, edge):
    assert_same_rows(
        standard.geographic_risk(edge), [("X", 4, 75000.24, 0), ("Y", 1, 0.0, 0)]
    )
    boundary_txns = [
        make_declined_txn("", txn_amount=amount)
        for amount in ("250000.00", "249999.99")
    ]
    scored_df = standard.geographic_risk(make_typed_df(spark, boundary_txns))
    assert_same_rows(scored_df, [("X", 2, 250000.0, 1)])


def test_card_company_performance(edge):
    assert collect_rows(standard.card_company_performance(edge)) == [
        ("A", 7, 500000.01, 300000.97, 14.286),
        ("B", 1, 500000.0, 0.0, 100.0),
        ("b", 3, 2.01, 0.0, 66.667),
        ("C", 3, 0.0, 0.0, 33.333),
    ]


def test_metrics_do_not_depend_on_partitioning(spark, sample_data):
    txns_df = read_transactions(spark, sample_data)
    expected, actual = (
        collect_rows(standard.merchant_performance(txns_df.repartition(n)))
        for n in (1, 64)
    )
    assert expected == actual


def test_each_report_scans_once_with_column_pruning(spark, sample_data):
    for name, report_df in bundle.run_reports(
        read_transactions(spark, sample_data)
    ).items():
        plan = get_physical_plan(report_df)
        (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
        assert name == "High_Risk_Txns" or len(columns.split(",")) <= 4
        assert (
            "Join" not in plan and "Python" not in plan and "SortAggregate" not in plan
        )


def test_high_risk_filter_is_pushed_down_on_typed_table(spark, edge, root):
    edge.write.parquet(root)
    plan = get_physical_plan(standard.high_risk_transactions(spark.read.parquet(root)))
    assert "GreaterThanOrEqual(txn_amount,50000.50)" in plan


def test_bundles_contain_all_reports_and_preserve_earlier_runs(spark, edge, root):
    first_path = bundle.publish_bundle(edge, root)
    files_before = data_files(first_path)
    assert bundle.publish_bundle(edge.limit(1), root) != first_path
    assert data_files(first_path) == files_before

    reports = bundle.run_reports(edge)
    for name, report_df in reports.items():
        assert_same_rows(bundle.read_sheet(spark, first_path, name), report_df)
    row_counts = [2, 6, 4, 1, 5, 2, 0, 3, 2, 4]
    expected_manifest = zip(range(1, 11), reports, row_counts, [14] * 10)
    assert_same_rows(bundle.read_manifest(spark, first_path), expected_manifest)


def test_control_totals_detect_row_missing_from_bundle(spark, edge, root):
    path = bundle.publish_bundle(edge, root)
    late_df = make_typed_df(spark, [make_txn(txn_status="Reversed", txn_amount="0.01")])
    totals_df = controls.control_totals(edge.unionByName(late_df), path)
    assert_same_rows(
        totals_df.filter("NOT agrees").select("sheet_name", "column_name"),
        [
            ("Merchant_Performance", "total_txns"),
            ("Merchant_Performance", "total_revenue"),
            ("Reversal_Impact", "reversal_count"),
            ("Reversal_Impact", "total_reversed_amount"),
            ("Card_Company_Performance", "total_txns"),
        ],
    )


def test_job_bundle_export_preserves_order_and_empty_sheets(spark, edge, root):
    (bundle_path,) = publish_job_bundles(edge, ["j1"], f"{root}/jobs").values()
    export_path = bundle.export_as_csv(spark, bundle_path, f"{root}/csv")

    def read_first_column(sheet_name: str) -> list[str]:
        (file,) = Path(bundle.sheet_path(export_path, sheet_name)).glob("*.csv")
        return [row[0] for row in csv.reader(file.read_text().splitlines())]

    assert read_first_column("Card_Company_Performance") == [
        "card_company",
        "A",
        "B",
        "b",
        "C",
    ]
    assert read_first_column("Bill_Cycle_Anomaly") == ["person_name"]
    assert_same_rows(
        bundle.read_manifest(spark, export_path),
        bundle.read_manifest(spark, bundle_path),
    )


def test_manifest_is_not_written_when_report_fails(edge, root):
    reports = {
        "Good": edge,
        "Bad": edge.select(F.raise_error("lost").cast("int").alias("value")),
    }
    with pytest.raises(PySparkException):
        bundle.publish_bundle(edge, root, reports)
    assert [path.name for path in Path(root).glob("*/sheet=[GM]*")] == ["sheet=Good"]


def test_csv_sheets_are_spreadsheet_compatible(spark, edge, root):
    report_df = (
        spark.range(0, 1, 1, 1)
        .select(F.lit(2 / 3), F.lit(2117026949.07))
        .toDF("a", "b")
    )
    path = bundle.publish_bundle(edge, root, {"N" * 40: report_df}, as_csv=True)
    (file,) = Path(bundle.sheet_path(path, "N" * 31)).glob("*.csv")
    rows = list(csv.reader(file.read_text().splitlines()))
    assert rows == [["a", "b"], ["0.667", "2117026949.070"]]
    with pytest.raises(ValueError):
        bundle.publish_bundle(edge, root, {"N" * 40: report_df, "N" * 41: report_df})


def test_job_bundles_match_per_job_reports(spark, awkward_data, root):
    txns_df = read_transactions(spark, awkward_data)
    bundles = publish_job_bundles(txns_df, ["007260", "7260", "a b:c%", "absent"], root)
    assert bundles.keys() == {"007260", "7260", "a b:c%"}
    for job_id in ("007260", "a b:c%"):
        for name, report_df in bundle.run_reports(
            txns_df.filter(F.col("job_id") == job_id)
        ).items():
            sheet_df = bundle.read_sheet(spark, bundles[job_id], name)
            expected = collect_rows(report_df)
            assert sheet_df.dtypes == report_df.dtypes
            assert_same_rows(sheet_df, expected)
            if bundle.SHEETS[name].ranked_by:
                part_files = sorted(
                    data_files(bundle.sheet_path(bundles[job_id], bundle.WORKBOOK))
                )
                rows = [
                    row
                    for part in part_files
                    for row in pq.ParquetFile(part).read().to_pylist()
                ]
                assert [
                    tuple(row[name].values()) for row in rows if row[name]
                ] == expected


def test_duplicate_high_risk_rows_are_written_by_multiple_tasks(spark, root):
    high_risk_txn = make_txn(
        txn_status="Declined", merch_cat="Travel", txn_amount="60000"
    )
    make_typed_df(spark, [high_risk_txn] * 4000).repartition(8).write.parquet(
        f"{root}/txns"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        bundles = publish_job_bundles(
            spark.read.parquet(f"{root}/txns"), ["j1"], f"{root}/out"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert bundle.read_sheet(spark, bundles["j1"], "High_Risk_Txns").count() == 4000
    assert (
        max(pq.read_metadata(part).num_rows for part in data_files(bundles["j1"]))
        < 3000
    )


def test_overwriting_job_bundle_removes_stale_data(spark, edge, root):
    publish_job_bundles(edge, ["j1"], root)
    (path,) = publish_job_bundles(
        make_typed_df(spark, [make_txn()]), ["j1"], root
    ).values()
    assert bundle.read_sheet(spark, path, "Fraud_Alerts").isEmpty()
    counts_df = (
        bundle.read_manifest(spark, path).orderBy("sheet_no").select("sheet_rows")
    )
    assert [count for (count,) in collect_rows(counts_df)] == [
        0,
        1,
        1,
        0,
        1,
        0,
        0,
        1,
        0,
        1,
    ]
