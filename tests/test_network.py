from collections import Counter

from swipelake.fraud import queries
from tests import brute_force
from tests.builders import load
from tests.comparison import assert_same_rows


def load_rows_with_person_name(data_dir: str) -> list[dict]:
    return [
        row for row in load(data_dir, "card_txns") if row["person_name"] is not None
    ]


def build_person_adjacency(rows: list[dict]) -> dict[str, set[str]]:
    return brute_force.build_adjacency(
        (row["person_name"], (column, row[column]))
        for row in rows
        for column in ("card_number", "acct_num")
        if row[column] is not None
    )


def load_fraud_cards(data_dir: str) -> set[str]:
    reviews = load(data_dir, "fraud_reviews")
    return {row["card_number"] for row in reviews if row["is_fraud"]} - {None}


def test_linked_customer_groups(spark, any_data):
    rows = load_rows_with_person_name(any_data)
    adjacency = build_person_adjacency(rows)
    decline_counts = Counter(
        row["person_name"] for row in rows if row["txn_status"] == "Declined"
    )
    expected = []
    for person in {row["person_name"] for row in rows}:
        component = brute_force.shortest_path_lengths(person, adjacency)
        expected.append(
            (
                person,
                min(component),
                len(component),
                sum(decline_counts[name] for name in component),
            )
        )
    assert_same_rows(queries.linked_customer_groups(spark, any_data), expected)


def test_fraud_link_distance(spark, any_data):
    rows = load_rows_with_person_name(any_data)
    fraud_cards = load_fraud_cards(any_data)
    nearest = {}
    adjacency = build_person_adjacency(rows)
    for source in {
        row["person_name"] for row in rows if row["card_number"] in fraud_cards
    }:
        for person, hops in brute_force.shortest_path_lengths(
            source, adjacency
        ).items():
            nearest[person] = min(nearest.get(person, (hops, source)), (hops, source))
    expected = [
        (person, *hops_and_source) for person, hops_and_source in nearest.items()
    ]
    assert_same_rows(queries.fraud_link_distance(spark, any_data), expected)


def test_merchant_risk_propagation(spark, any_data):
    pairs = {
        (row["card_number"], row["merch_name"]) for row in load(any_data, "card_txns")
    }
    edges = {pair for pair in pairs if None not in pair}
    expected = brute_force.page_rank(
        edges, load_fraud_cards(any_data), iterations=10, restart=0.15
    )
    assert_same_rows(queries.merchant_risk_propagation(spark, any_data), expected)
