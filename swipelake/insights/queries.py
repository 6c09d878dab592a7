"""Query entry points for revenue and customer analyses over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.insights import customers, estimates, retries, revenue
from swipelake.session import run_folder
from swipelake.sources.dataset import read_transactions
from swipelake.sources.versioned import publish


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of volume and approval KPIs by card company, category, city and payment method."""
    return revenue.build_kpi_cube(read_transactions(spark, data_dir))


def top_merchants_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three merchants by revenue per city and category, with their market share."""
    return revenue.get_top_merchants(read_transactions(spark, data_dir))


def merchant_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, growth and year-to-date revenue per merchant."""
    return revenue.compute_merchant_monthly_trend(read_transactions(spark, data_dir))


def city_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly purchase revenue per city, net of refunds and reversals."""
    return revenue.compute_city_net_revenue(read_transactions(spark, data_dir))


def payment_method_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily declines per payment method and flag rates over twice the four-week baseline."""
    return revenue.detect_payment_method_outages(read_transactions(spark, data_dir))


def merchant_decline_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each merchant's declined sales as lost or recovered by a retry within 15 minutes."""
    return retries.compute_decline_recovery(read_transactions(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for each monthly acquisition cohort."""
    return customers.compute_cohort_retention(read_transactions(spark, data_dir))


def customer_risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise spend, reversals, high-risk payments, alerts and high-volume cycles per customer."""
    return customers.build_risk_overview(read_transactions(spark, data_dir))


def account_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled monthly statements with a running balance for each account."""
    return customers.build_monthly_statements(read_transactions(spark, data_dir))


def bill_cycle_spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find billing cycles where spend exceeds five times the customer's median."""
    return customers.find_cycle_spend_outliers(read_transactions(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series of three or more monthly payments with the same card, merchant and amount."""
    return customers.find_recurring_payments(read_transactions(spark, data_dir))


def approx_active_cards(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store monthly sketches of each company's cards, and estimate its active cards from them."""
    sketches = estimates.card_sketches(read_transactions(spark, data_dir))
    published = publish(sketches, root or run_folder(spark, "card-sketches"))
    return estimates.active_cards(published.read())


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 transaction amounts to help set risk thresholds."""
    return estimates.estimate_amount_quantiles(read_transactions(spark, data_dir))


def approx_heavy_decliners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards that each account for at least 0.1% of all declines."""
    return estimates.find_high_decline_cards(read_transactions(spark, data_dir))
