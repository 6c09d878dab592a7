"""Compare alert rule performance and prioritize cases for review."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.fraud import patterns
from swipelake.fraud.verdicts import (
    CARD_DAY_KEY,
    compute_alert_metrics,
    get_reviewed_card_days,
)
from swipelake.functions.periods import txn_date
from swipelake.reports import standard
from swipelake.session import checkpoint, stage

# Maps each rule name to its detection function and the column that provides the alert date.
RULES = {
    "card_testing": (patterns.approvals_after_declines, "txn_time"),
    "city_hop": (patterns.city_hops, "txn_time"),
    "daily_declines": (standard.fraud_alerts, "txn_date"),
    "decline_velocity": (patterns.decline_velocity, "txn_time"),
    "high_risk": (lambda txns: txns.filter(standard.is_high_risk()), "txn_datetime"),
    "split_payment": (patterns.split_payments, "txn_date"),
}
_RULE_COLUMNS = (
    "card_number",
    "txn_datetime",
    "txn_amount",
    "txn_status",
    "txn_type",
    "merch_name",
    "merch_cat",
    "city",
)


def flag_card_days(txns: DataFrame) -> DataFrame:
    """Return each card-day that triggered an alert, with a boolean column per rule."""
    # Each rule groups by its own keys. Stage the input so it is read and parsed only once.
    txns = stage(
        txns.select(*_RULE_COLUMNS).dropna(subset=["card_number", "txn_datetime"])
    )
    alerts = (
        find_alerts(txns).select(
            "card_number", txn_date(date_column), F.lit(rule).alias("rule")
        )
        for rule, (find_alerts, date_column) in RULES.items()
    )
    card_days = reduce(DataFrame.union, alerts).dropna().groupBy(*CARD_DAY_KEY)
    return card_days.agg(
        *(F.bool_or(F.col("rule") == rule).alias(rule) for rule in RULES)
    )


def build_rule_scorecard(txns: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute volume, precision and recall per rule, for "any" rule and for "several" at once."""
    card_days = flag_card_days(txns).join(
        get_reviewed_card_days(reviews), CARD_DAY_KEY, "full"
    )
    histogram = card_days.fillna(False, list(RULES)).groupBy(*RULES, "is_fraud").count()
    triggered_count = sum(F.col(rule).cast("int") for rule in RULES)
    alert_conditions = {
        **{rule: F.col(rule) for rule in RULES},
        "any": triggered_count > 0,
        "several": triggered_count > 1,
    }
    return compute_alert_metrics(histogram, "rule", alert_conditions)


def build_case_queue(txns: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return flagged card-days with no verdict, in descending order of fraud probability.

    ``fraud_chance`` is the fraud rate among reviewed card-days that triggered the same
    ``rules``, with Laplace (add-one) smoothing so that a single verdict cannot dominate.
    """
    triggered_rules = F.concat_ws(
        ",", *(F.when(F.col(rule), rule) for rule in RULES)
    ).alias("rules")
    flagged = flag_card_days(txns).select(*CARD_DAY_KEY, triggered_rules)
    cases = checkpoint(
        flagged.join(get_reviewed_card_days(reviews), CARD_DAY_KEY, "left")
    )
    # Small enough to broadcast: at most one row per combination of the six rules.
    fraud_rates = F.broadcast(
        cases.groupBy("rules").agg(
            F.count("is_fraud").alias("judged_alike"),
            ((F.count_if("is_fraud") + 1) / (F.count("is_fraud") + 2)).alias(
                "fraud_chance"
            ),
        )
    )
    return (
        cases.filter(F.isnull("is_fraud"))
        .join(fraud_rates, "rules")
        .select(*CARD_DAY_KEY, *fraud_rates.columns)
        .orderBy(F.desc("fraud_chance"), F.desc("txn_date"), "card_number")
    )
