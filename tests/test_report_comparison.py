from collections import Counter

from swipelake.definitions import get_sql_definitions
from swipelake.reports import queries
from swipelake.reports.bundle import SHEETS
from tests.builders import load, write_dataset
from tests.comparison import assert_same_rows, connect


def report_rows(data_dir: str, sheet_name: str) -> Counter:
    with connect(data_dir) as connection:
        return Counter(
            connection.sql(
                get_sql_definitions()[SHEETS[sheet_name].report.__name__]
            ).fetchall()
        )


def test_failed_job_impact_matches_diff_of_recomputed_reports(
    spark, awkward_data, tmp_path
):
    statuses = {
        job["job_id"]: job["status"] for job in load(awkward_data, "job_ledger")
    }
    rows = load(awkward_data, "card_txns")
    retained_rows = [row for row in rows if statuses.get(row["job_id"]) != "FAILED"]
    cleaned_dir = write_dataset(tmp_path, card_txns=retained_rows)

    expected = []
    for name, sheet in SHEETS.items():
        old_rows, new_rows = report_rows(awkward_data, name), report_rows(
            cleaned_dir, name
        )
        old_keys, new_keys = (
            Counter(row[: len(sheet.keys) or None] for row in row_counts.elements())
            for row_counts in (old_rows, new_rows)
        )
        unchanged = (old_rows & new_rows).total()
        matched = (old_keys & new_keys).total()
        removed = old_rows.total() - matched
        added = new_rows.total() - matched
        expected.append((name, unchanged, matched - unchanged, removed, added))

    assert any(row[2] for row in expected) and any(row[3] for row in expected)
    assert_same_rows(queries.failed_job_report_impact(spark, awkward_data), expected)
