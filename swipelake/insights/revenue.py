"""Revenue by merchant, city, month and payment method.

Each analysis aggregates transactions first. Windows then run over months or days, so partition
size is bounded by the date range regardless of a merchant's or payment method's row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipelake.domain import APPROVED, DECLINED, PENDING, PURCHASE, REFUND, REVERSED
from swipelake.functions.conditions import has_status, has_type, present
from swipelake.functions.money import (
    TOTAL_TYPE,
    coalesce_zero,
    percentage,
    ratio,
    total,
)
from swipelake.functions.periods import txn_date, txn_month
from swipelake.reports.standard import DECLINE_COUNT_THRESHOLD

CUBE_DIMENSIONS = ("card_company", "merch_cat", "city", "pay_meth")


def build_kpi_cube(txns: DataFrame) -> DataFrame:
    """Compute dashboard KPIs for every combination of the four dimensions, including subtotals.

    ``rolled_up`` is a bitmask of the aggregated dimensions that distinguishes subtotals from null
    values. The sixteen grouping sets are expanded from pre-aggregated totals, not raw transactions.
    """
    count_exprs = {
        "total_txns": F.count("*"),
        "approved_txns": F.count_if(has_status(APPROVED)),
        "declined_txns": F.count_if(has_status(DECLINED)),
    }
    base_totals = txns.groupBy(*CUBE_DIMENSIONS).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        total(where=has_status(APPROVED)).alias("approved_amount"),
    )
    cube = base_totals.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in count_exprs),
        coalesce_zero(F.sum("approved_amount")).alias("approved_amount"),
    )
    rate = percentage(F.col("approved_txns"), F.col("total_txns"), 3).cast("double")
    return cube.select(
        "rolled_up",
        *CUBE_DIMENSIONS,
        *count_exprs,
        "approved_amount",
        rate.alias("approval_rate_pct"),
    )


def get_top_merchants(txns: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` merchants by approved and pending revenue per city and category."""
    market_key = ["city", "merch_cat"]
    merchant_totals = (
        txns.filter(has_status(APPROVED, PENDING) & present(*market_key, "merch_name"))
        .groupBy(*market_key, "merch_name")
        .agg(total().alias("revenue"), F.count("txn_amount").alias("txn_volume"))
        .filter(F.col("txn_volume") > 0)
    )
    # With rank as the only window expression, each task shuffles only its local top N.
    rank = F.row_number().over(
        Window.partitionBy(*market_key).orderBy(F.desc("revenue"), "merch_name")
    )
    top_merchants = merchant_totals.withColumn("merchant_rank", rank).filter(
        F.col("merchant_rank") <= top_n
    )
    market_totals = merchant_totals.groupBy(*market_key).agg(
        total("revenue").alias("market_revenue")
    )
    return top_merchants.join(market_totals, market_key).select(
        *market_key,
        "merchant_rank",
        "merch_name",
        "revenue",
        "txn_volume",
        ratio(F.col("revenue"), F.col("market_revenue")).alias("revenue_share"),
    )


def compute_merchant_monthly_trend(txns: DataFrame) -> DataFrame:
    """Compute monthly revenue, month-over-month growth and year-to-date revenue per merchant."""
    monthly_totals = (
        txns.filter(present("merch_name", "txn_datetime"))
        .groupBy("merch_name", txn_month())
        .agg(F.count("txn_amount").alias("total_txns"), total().alias("revenue"))
        .filter(F.col("total_txns") > 0)
    )
    window = Window.partitionBy("merch_name").orderBy("txn_month")
    ytd_window = Window.partitionBy("merch_name", F.year("txn_month")).orderBy(
        "txn_month"
    )
    is_consecutive = F.lag("txn_month").over(window) == F.add_months("txn_month", -1)
    previous_revenue = F.col("previous_revenue")
    growth_pct = ratio(100 * (F.col("revenue") - previous_revenue), previous_revenue)
    return (
        monthly_totals.withColumn(
            "previous_revenue", F.when(is_consecutive, F.lag("revenue").over(window))
        )
        .withColumn("growth_pct", F.when(previous_revenue > 0, growth_pct))
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window).cast(TOTAL_TYPE))
    )


def compute_city_net_revenue(txns: DataFrame) -> DataFrame:
    """Compute purchases net of refunds and reversals, and pending amounts, per city and month."""

    def sum_amount(txn_type: str, status: str) -> Column:
        return coalesce_zero(total(where=has_type(txn_type) & has_status(status)))

    monthly_totals = txns.groupBy("city", txn_month()).agg(
        F.count("*").alias("txn_count"),
        sum_amount(PURCHASE, APPROVED).alias("purchases"),
        sum_amount(REFUND, APPROVED).alias("refunds"),
        sum_amount(PURCHASE, REVERSED).alias("reversals"),
        sum_amount(PURCHASE, PENDING).alias("pending"),
    )
    net_revenue = F.col("purchases") - F.col("refunds") - F.col("reversals")
    return monthly_totals.withColumn("net_revenue", net_revenue.cast(TOTAL_TYPE))


def detect_payment_method_outages(
    txns: DataFrame, baseline_days: int = 28, factor: int = 2
) -> DataFrame:
    """Compare each payment method's daily declines with a trailing baseline.

    A day is flagged as an outage if its decline count exceeds ``DECLINE_COUNT_THRESHOLD`` and its
    decline rate exceeds ``factor`` times the baseline rate.
    """
    daily_counts = (
        txns.filter(present("pay_meth", "txn_datetime"))
        .groupBy("pay_meth", txn_date())
        .agg(
            F.count("*").alias("total_txns"),
            F.count_if(has_status(DECLINED)).alias("declines"),
        )
    )
    window = Window.partitionBy("pay_meth").orderBy(F.unix_date("txn_date"))
    baseline_window = window.rangeBetween(-baseline_days, -1)
    with_baseline = daily_counts.withColumns(
        {
            "baseline_txns": F.zeroifnull(F.sum("total_txns").over(baseline_window)),
            "baseline_declines": F.zeroifnull(F.sum("declines").over(baseline_window)),
        }
    )
    # Compare rates by cross-multiplying as decimals to avoid rounding and overflow.
    scaled_rate = F.col("declines").cast("decimal(18,0)") * F.col("baseline_txns")
    scaled_baseline = F.col("baseline_declines").cast("decimal(18,0)") * F.col(
        "total_txns"
    )
    is_outage = (F.col("declines") > DECLINE_COUNT_THRESHOLD) & (
        scaled_rate > scaled_baseline * factor
    )
    return with_baseline.withColumn("is_outage", is_outage)
