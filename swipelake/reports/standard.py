"""The ten standard reports over typed transactions.

Each report needs one scan and at most one aggregation. Map-side partial aggregation means that a
skewed card or merchant key adds no cost. Null keys are grouped and rows are not deduplicated.

``per`` lists extra leading grouping keys. With ``per=["job_id"]`` a single pass computes the report
for every job, and the caller is responsible for sorting the result.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.domain import APPROVED, DECLINED, PENDING, REVERSED, TRANSACTION_COLUMNS
from swipelake.functions.conditions import has_status
from swipelake.functions.money import (
    mean,
    mean_amount,
    percentage,
    total,
    truncate_to_int,
)
from swipelake.functions.periods import txn_date

# Default report thresholds; amounts are in rupees.
HIGH_RISK_THRESHOLD = 50_000
HIGH_RISK_CATEGORIES = ("Travel", "Dining")
PREMIUM_SPEND_THRESHOLD = 500_000
REGULAR_SPEND_THRESHOLD = 100_000
DECLINE_COUNT_THRESHOLD = 3
REVERSED_PER_POINT = 100_000
CYCLE_TXN_THRESHOLD = 50
DECLINED_PER_POINT = 1_000_000

MERCHANT = ("merch_name", "merch_cat")
CUSTOMER = ("person_name", "card_company")


def is_high_risk(
    above: int = HIGH_RISK_THRESHOLD,
    categories: Sequence[str] = HIGH_RISK_CATEGORIES,
    status: str = DECLINED,
) -> Column:
    """Match declines in a high-risk category whose amount, rounded to rupees, exceeds ``above``."""
    # Add half a rupee to the threshold instead of rounding, to allow Parquet predicate pushdown.
    is_large = F.col("txn_amount") >= above + Decimal("0.50")
    return has_status(status) & F.col("merch_cat").isin(*categories) & is_large


def high_risk_transactions(
    txns: DataFrame,
    per: Sequence[str] = (),
    above: int = HIGH_RISK_THRESHOLD,
    categories: Sequence[str] = HIGH_RISK_CATEGORIES,
    status: str = DECLINED,
) -> DataFrame:
    """Return high-risk transactions: by default, large declines in travel and dining."""
    return txns.filter(is_high_risk(above, categories, status)).select(
        *per, *TRANSACTION_COLUMNS
    )


def merchant_totals(txns: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate the counts and sums for the merchant report. They are additive across batches."""
    return txns.groupBy(*per, *MERCHANT).agg(
        F.count("*").alias("total_txns"),
        F.count_if(has_status(APPROVED)).alias("approved_txns"),
        F.count("txn_amount").alias("amount_count"),
        total().alias("amount_sum"),
    )


def merchant_metrics() -> list[Column]:
    """Derive revenue, average amount and approval rate from the ``merchant_totals`` columns."""
    approval_rate = percentage(F.col("approved_txns"), F.col("total_txns"), 3)
    return [
        _as_double(F.col("amount_sum"), "total_revenue"),
        _as_double(mean_amount(F.col("amount_sum"), F.col("amount_count")), "avg_txn"),
        _as_double(approval_rate, "approval_rate_pct"),
    ]


def merchant_performance(txns: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Report metrics per merchant and category, sorted by revenue. Revenue includes all statuses."""
    report = merchant_totals(txns, per).select(
        *per, *MERCHANT, "total_txns", *merchant_metrics()
    )
    return _sort_report(report, per, "total_revenue", *MERCHANT)


def spend_segment(
    spend: Column,
    premium_above: int = PREMIUM_SPEND_THRESHOLD,
    regular_above: int = REGULAR_SPEND_THRESHOLD,
) -> Column:
    """Map total approved spend to a value segment. A null total maps to Low-Value."""
    return (
        F.when(spend > premium_above, "Premium")
        .when(spend > regular_above, "Regular")
        .otherwise("Low-Value")
    )


def customer_segments(
    txns: DataFrame,
    per: Sequence[str] = (),
    premium_above: int = PREMIUM_SPEND_THRESHOLD,
    regular_above: int = REGULAR_SPEND_THRESHOLD,
) -> DataFrame:
    """Aggregate approved spend per customer and card company, and assign a value segment."""
    approved = txns.filter(has_status(APPROVED))
    return approved.groupBy(*per, *CUSTOMER).agg(
        _as_double(total(), "total_spend"),
        F.count("*").alias("txn_count"),
        _as_double(mean(), "avg_ticket_size"),
        spend_segment(total(), premium_above, regular_above).alias("customer_segment"),
    )


def daily_declines(txns: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count declines per card and day. Days without declines are omitted."""
    by_card_and_date = txns.filter(has_status(DECLINED)).groupBy(
        *per, "card_number", txn_date()
    )
    return by_card_and_date.agg(F.count("*").alias("decline_count"))


def fraud_alerts(
    txns: DataFrame, per: Sequence[str] = (), above: int = DECLINE_COUNT_THRESHOLD
) -> DataFrame:
    """Return cards declined more than ``above`` times in a single day."""
    return daily_declines(txns, per).filter(F.col("decline_count") > above)


def category_revenue(txns: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate approved and pending revenue by merchant category and city, largest first."""
    revenue_txns = txns.filter(has_status(APPROVED, PENDING))
    report = revenue_txns.groupBy(*per, "merch_cat", "city").agg(
        _as_double(total(), "category_revenue"), F.count("*").alias("txn_volume")
    )
    return _sort_report(report, per, "category_revenue", "merch_cat", "city")


def reversal_impact(
    txns: DataFrame, per: Sequence[str] = (), per_point: int = REVERSED_PER_POINT
) -> DataFrame:
    """Score reversals per customer and card company, at one point per full ``per_point`` rupees."""
    reversals = txns.filter(has_status(REVERSED))
    return reversals.groupBy(*per, *CUSTOMER).agg(
        _as_double(total(), "total_reversed_amount"),
        F.count("*").alias("reversal_count"),
        truncate_to_int(total() / per_point).alias("reversal_risk_score"),
    )


def bill_cycle_anomaly(
    txns: DataFrame, per: Sequence[str] = (), above: int = CYCLE_TXN_THRESHOLD
) -> DataFrame:
    """Return customers with more than ``above`` transactions of any status in a billing cycle."""
    cycle_totals = txns.groupBy(*per, "person_name", "bill_cyc").agg(
        F.count("*").alias("txns_per_cycle"),
        _as_double(total(), "spend_per_cycle"),
        _as_double(mean(), "avg_per_txn"),
    )
    return cycle_totals.filter(F.col("txns_per_cycle") > above)


def payment_method_efficiency(txns: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Report payment methods that have approvals, sorted by approved volume in whole rupees.

    Null is not a single payment method, so its total count and success rate are left null.
    """
    is_approved = has_status(APPROVED)
    success_count = F.count_if(is_approved)
    attempt_count = F.when(F.isnotnull("pay_meth"), F.count("*"))
    volume = F.sum(F.when(is_approved, F.round("txn_amount")))
    method_metrics = txns.groupBy(*per, "pay_meth").agg(
        success_count.alias("successful_txns"),
        volume.cast("decimal(20,0)").alias("processed_volume"),
        _as_double(mean(where=is_approved), "avg_txn_size"),
        attempt_count.alias("total_txns"),
        percentage(success_count, attempt_count, 2)
        .cast("decimal(5,2)")
        .alias("success_rate"),
    )
    report = method_metrics.filter(F.col("successful_txns") > 0)
    return _sort_report(report, per, "processed_volume", "pay_meth")


def geographic_risk(
    txns: DataFrame, per: Sequence[str] = (), per_point: int = DECLINED_PER_POINT
) -> DataFrame:
    """Score cities by decline count times the mean declined amount, rounded as in the report."""
    declines = txns.filter(has_status(DECLINED))
    exposure = F.count("*") * mean().cast("decimal(12,2)")
    return declines.groupBy(*per, "city").agg(
        F.count("*").alias("decline_count"),
        _as_double(mean(), "avg_declined_amount"),
        truncate_to_int(F.round(exposure.cast("decimal(26,2)") / per_point)).alias(
            "risk_score"
        ),
    )


def card_company_performance(txns: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Report card companies sorted by approved amount, with declined amount and approval rate."""

    def sum_for_status(status: str) -> Column:
        # The result is null only if every row has this status and a null amount.
        fallback = F.when(F.count_if(has_status(status)) < F.count("*"), 0)
        return F.coalesce(total(where=has_status(status)), fallback)

    approval_rate = percentage(F.count_if(has_status(APPROVED)), F.count("*"), 3)
    report = txns.groupBy(*per, "card_company").agg(
        F.count("*").alias("total_txns"),
        _as_double(sum_for_status(APPROVED), "approved_amount"),
        _as_double(sum_for_status(DECLINED), "declined_amount"),
        _as_double(approval_rate, "approval_rate_pct"),
    )
    return _sort_report(report, per, "approved_amount", "card_company")


def _sort_report(
    report: DataFrame, per: Sequence[str], metric: str, *tiebreakers: str
) -> DataFrame:
    return report if per else report.orderBy(F.desc(metric), *tiebreakers)


def _as_double(value: Column, name: str) -> Column:
    """Cast a metric to double for report output. Apply only after all arithmetic is done."""
    return value.cast("double").alias(name)
