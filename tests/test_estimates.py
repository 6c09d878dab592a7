from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from swipelake.insights import estimates, queries
from tests import brute_force
from tests.comparison import collect_rows


@pytest.fixture(params=["larger_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approved(data_dir: str) -> list[dict]:
    return [
        row
        for row in brute_force.transactions(data_dir)
        if row["txn_status"] == "Approved"
    ]


def test_active_card_estimates_are_close_to_exact_counts(spark, data_dir):
    cards_by_group = defaultdict(list)
    for row in approved(data_dir):
        if row["card_number"] is not None and row["txn_datetime"]:
            for period in (f"{row['txn_datetime']:%Y-%m}", "all"):
                cards_by_group[row["card_company"], period].append(row["card_number"])
    actual = collect_rows(queries.approx_active_cards(spark, data_dir))

    assert len(actual) == len(cards_by_group)
    for company, period, txn_count, estimate in actual:
        assert txn_count == len(cards_by_group[company, period])
        assert estimate == pytest.approx(
            len(set(cards_by_group[company, period])), rel=0.03, abs=1
        )


def test_merges_sketches_from_overlapping_deliveries(spark):
    def make_delivery_df(first_card: int):
        return spark.range(first_card, first_card + 200_000).select(
            F.col("id").cast("string").alias("card_number"),
            F.lit("Examplecard").alias("card_company"),
            F.lit("Approved").alias("txn_status"),
            F.lit("2025-01-01").cast("timestamp").alias("txn_datetime"),
        )

    left_df, right_df = (
        estimates.card_sketches(make_delivery_df(first_card))
        for first_card in (0, 100_000)
    )
    for row in estimates.active_cards(left_df.union(right_df)).collect():
        assert (row.txn_count, row.active_cards) == (
            400_000,
            pytest.approx(300_000, rel=0.03),
        )


def test_quantiles_are_observed_amounts_within_rank_error_bound(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for row in approved(data_dir):
        if row["txn_amount"] is not None:
            amounts_by_group[row["merch_cat"], row["pay_meth"]].append(
                row["txn_amount"]
            )
    actual = collect_rows(queries.approx_ticket_quantiles(spark, data_dir))

    assert len(actual) == len(amounts_by_group)
    for category, method, count, min_amount, max_amount, *quantiles in actual:
        amounts = amounts_by_group[category, method]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (probability + 0.002) * count
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (probability - 0.002) * count
            )
