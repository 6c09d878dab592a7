"""Check triage results against the alerts produced by each rule's SQL definition."""

from collections import defaultdict

from swipelake.definitions import get_sql_definitions
from swipelake.fraud import queries
from tests.builders import load
from tests.comparison import assert_same_rows, connect, collect_rows

RULE_SOURCES = {
    "card_testing": ("approval_after_declines", "txn_time"),
    "city_hop": ("city_hop_alerts", "txn_time"),
    "daily_declines": ("fraud_alerts", "txn_date"),
    "decline_velocity": ("rolling_decline_velocity", "txn_time"),
    "high_risk": ("high_risk_transactions", "txn_datetime"),
    "split_payment": ("split_payment_alerts", "txn_date"),
}


def rules_by_card_day(data_dir: str) -> dict[tuple, list[str]]:
    triggered_rules = defaultdict(list)
    definitions = get_sql_definitions()
    with connect(data_dir) as connection:
        for rule, (query, time_col) in RULE_SOURCES.items():
            sql = f"SELECT DISTINCT card_number, CAST({time_col} AS DATE) FROM ({definitions[query]})"
            for card_day in connection.sql(sql).fetchall():
                triggered_rules[card_day].append(rule)
    return {
        card_day: rules
        for card_day, rules in triggered_rules.items()
        if None not in card_day
    }


def verdicts_by_card_day(data_dir: str) -> dict[tuple, bool]:
    verdicts = defaultdict(bool)
    for row in load(data_dir, "fraud_reviews"):
        if None not in (row["card_number"], row["txn_date"], row["is_fraud"]):
            verdicts[row["card_number"], row["txn_date"]] |= row["is_fraud"]
    return dict(verdicts)


def test_fraud_rule_scorecard(spark, any_data):
    triggered_rules = rules_by_card_day(any_data)
    verdicts = verdicts_by_card_day(any_data)
    alerts_by_rule = {
        rule: [key for key in triggered_rules if rule in triggered_rules[key]]
        for rule in RULE_SOURCES
    }
    alerts_by_rule |= {
        "any": list(triggered_rules),
        "several": [key for key in triggered_rules if len(triggered_rules[key]) > 1],
    }
    fraud_count, expected = sum(verdicts.values()), []
    for rule, card_days in alerts_by_rule.items():
        true_positives, false_positives = (
            sum(verdicts.get(key) is label for key in card_days)
            for label in (True, False)
        )
        precision, recall = (
            true_positives / total if total else None
            for total in (true_positives + false_positives, fraud_count)
        )
        expected.append(
            (
                rule,
                len(card_days),
                true_positives,
                false_positives,
                fraud_count - true_positives,
                precision,
                recall,
            )
        )
    assert_same_rows(queries.fraud_rule_scorecard(spark, any_data), expected)


def test_fraud_case_queue(spark, any_data):
    triggered_rules = rules_by_card_day(any_data)
    verdicts = verdicts_by_card_day(any_data)
    expected = []
    for card_day in triggered_rules.keys() - verdicts.keys():
        matching_verdicts = [
            is_fraud
            for key, is_fraud in verdicts.items()
            if triggered_rules.get(key) == triggered_rules[card_day]
        ]
        fraud_probability = (sum(matching_verdicts) + 1) / (len(matching_verdicts) + 2)
        expected.append(
            (
                *card_day,
                ",".join(triggered_rules[card_day]),
                len(matching_verdicts),
                fraud_probability,
            )
        )
    queue = collect_rows(queries.fraud_case_queue(spark, any_data))
    assert_same_rows(queue, expected)
    assert queue == sorted(queue, key=lambda case: -case[-1])
