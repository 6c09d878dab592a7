from datetime import datetime
from decimal import Decimal

from swipelake.quality import queries, recovery, rules
from swipelake.sources.schema import specs_from_table
from tests.builders import FIELD_SPECS, make_df, make_raw_df, make_txn
from tests.comparison import assert_same_rows

# Synthetic malformed inputs and their recovered values. None means the row must stay quarantined.
AMOUNTS = {
    "₹585.45": Decimal("585.45"),
    "1,473.55": Decimal("1473.55"),
    "Rs. -12,34,567": Decimal(-1234567),
    "\t7": Decimal(7),
    "1,47": None,
    "$5": None,
    "N/A": None,
    "₹99,999,999,999": None,
}
TIMES = {
    "2025-03-01T14:22:09": datetime(2025, 3, 1, 14, 22, 9),
    "01/03/2025 14:22": datetime(2025, 3, 1, 14, 22),
    "2025-03-01": datetime(2025, 3, 1),
    "2025-03-01T14:22:09+05:30": None,
    "03/13/2025 14:22": None,
    "2025-02-30": None,
}
ACCOUNTS = {
    "ZZ00 - TEST - 0000 - 0001": "ZZ00TEST00000001",
    "a1".ljust(30): "a1",
    "x" * 21: None,
}
MALFORMED_VALUES = {"txn_amount": AMOUNTS, "txn_datetime": TIMES, "acct_num": ACCOUNTS}


def test_only_unambiguous_values_are_recovered(spark, root):
    cases = [
        (name, *case)
        for name, values in MALFORMED_VALUES.items()
        for case in values.items()
    ]
    rows = [
        make_txn(job_id=str(i), **{name: raw_value})
        for i, (name, raw_value, _) in enumerate(cases)
    ]
    specs = specs_from_table(make_df(spark, FIELD_SPECS, "field_specs"))
    rejected_df = rules.rejected_rows(
        make_raw_df(spark, [*rows, make_txn(txn_amount=None)]), specs
    )
    result = recovery.recover(rejected_df, specs, root)

    for name in MALFORMED_VALUES:
        recovered_df = result.valid.read().filter(f"first_reasons LIKE '{name}:%'")
        expected = [
            (str(i), value)
            for i, (field, _, value) in enumerate(cases)
            if field == name and value is not None
        ]
        assert_same_rows(recovered_df.select("job_id", name), expected)
    assert result.quarantine.read().count() == sum(value is None for *_, value in cases)


def test_recovery_summary_counts_every_quarantined_row(spark, any_data):
    summary_df = queries.quarantine_recovery(spark, any_data)
    quarantine_counts_df = (
        queries.validate_and_quarantine(spark, any_data).groupBy("reasons").count()
    )
    assert_same_rows(
        summary_df.select("reasons", "quarantined_rows"), quarantine_counts_df
    )
    assert (
        summary_df.filter("recovered_rows > 0").isEmpty()
        == quarantine_counts_df.isEmpty()
    )
