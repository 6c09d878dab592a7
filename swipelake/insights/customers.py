"""Customer-, account- and card-level analyses.

Windows run over billing cycles, months or days rather than raw transactions, so per-task memory
stays bounded even for the largest corporate accounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipelake import domain
from swipelake.domain import APPROVED, DECLINED, PURCHASE, REVERSED
from swipelake.functions.conditions import has_status, has_type, present
from swipelake.functions.money import TOTAL_TYPE, coalesce_zero, total
from swipelake.functions.periods import txn_date, txn_month
from swipelake.operators.joins import join_lookup
from swipelake.reports.standard import CYCLE_TXN_THRESHOLD, fraud_alerts, is_high_risk


def build_risk_overview(txns: DataFrame) -> DataFrame:
    """Combine the spending, risk and alert report metrics into one row per customer.

    An alert is attributed to every customer with a decline on that card and date.
    """
    customer_txns = txns.filter(present("person_name"))
    cycle_totals = customer_txns.groupBy("person_name", "bill_cyc").agg(
        F.count("*").alias("txns"),
        total(where=has_status(APPROVED)).alias("approved"),
        total(where=has_status(REVERSED)).alias("reversed"),
        F.count_if(is_high_risk()).alias("high_risk"),
    )
    customer_totals = cycle_totals.groupBy("person_name").agg(
        F.sum("txns").alias("total_txns"),
        coalesce_zero(F.sum("approved")).alias("approved_spend"),
        coalesce_zero(F.sum("reversed")).alias("reversed_amount"),
        F.sum("high_risk").alias("high_risk_txns"),
        F.count_if(F.col("txns") > CYCLE_TXN_THRESHOLD).alias("busy_cycles"),
    )
    declines = customer_txns.filter(has_status(DECLINED)).select(
        "person_name", "card_number", txn_date()
    )
    flagged_declines = join_lookup(
        declines,
        fraud_alerts(txns),
        ["card_number", "txn_date"],
        "left_semi",
        load="decline_count",
    )
    alert_days = flagged_declines.distinct().groupBy("person_name").count()
    return customer_totals.join(alert_days, "person_name", "left").select(
        *customer_totals.columns[:-1],
        F.zeroifnull("count").alias("alert_days"),
        "busy_cycles",
    )


def build_monthly_statements(txns: DataFrame) -> DataFrame:
    """Build monthly statements from each account's first to last approved debit or credit.

    Purchases and withdrawals increase the balance owed; refunds and deposits decrease it.
    """
    is_debit = has_type(PURCHASE, domain.WITHDRAWAL)
    is_credit = has_type(domain.REFUND, domain.DEPOSIT)
    affects_balance = (
        has_status(APPROVED)
        & (is_debit | is_credit)
        & present("acct_num", "txn_datetime")
    )
    active_months = (
        txns.filter(affects_balance)
        .groupBy("acct_num", txn_month())
        .agg(
            F.count("txn_amount").alias("txn_count"),
            coalesce_zero(total(where=is_debit)).alias("debits"),
            coalesce_zero(total(where=is_credit)).alias("credits"),
        )
        .filter(F.col("txn_count") > 0)
    )
    window = Window.partitionBy("acct_num").orderBy("txn_month")
    net_change = F.col("debits") - F.col("credits")
    fill_until = F.coalesce(
        F.add_months(F.lead("txn_month").over(window), -1), "txn_month"
    )
    # Forward-fill each closing balance through the inactive months that follow it.
    all_months = active_months.withColumns(
        {
            "closing_balance": F.sum(net_change).over(window).cast(TOTAL_TYPE),
            "quiet_until": fill_until,
        }
    ).withColumn(
        "statement_month",
        F.explode(F.sequence("txn_month", "quiet_until", F.expr("INTERVAL 1 MONTH"))),
    )

    def zero_if_inactive(value: Column) -> Column:
        return F.when(F.col("statement_month") == F.col("txn_month"), value).otherwise(
            0
        )

    return all_months.select(
        "acct_num",
        "statement_month",
        zero_if_inactive(F.col("txn_count")).alias("txn_count"),
        (F.col("closing_balance") - zero_if_inactive(net_change))
        .cast(TOTAL_TYPE)
        .alias("opening_balance"),
        zero_if_inactive(F.col("debits")).alias("debits"),
        zero_if_inactive(F.col("credits")).alias("credits"),
        "closing_balance",
    )


def find_cycle_spend_outliers(
    txns: DataFrame, factor: int = 5, min_cycles: int = 6
) -> DataFrame:
    """Find billing cycles where spend exceeds ``factor`` times the customer's median cycle spend."""
    is_valid_cycle = F.col("bill_cyc").isin(*domain.BILLING_CYCLES)
    cycle_totals = (
        txns.filter(present("person_name") & is_valid_cycle)
        .groupBy("person_name", "bill_cyc")
        .agg(
            F.count("txn_amount").alias("txns_per_cycle"),
            total().alias("spend_per_cycle"),
        )
        .filter(F.col("txns_per_cycle") > 0)
    )
    # collect_list is safe here because a customer has at most twelve cycles.
    spends = F.sort_array(
        F.collect_list("spend_per_cycle").over(Window.partitionBy("person_name"))
    )
    lower_median_index = ((F.size("spends") - 1) / 2).cast("int")
    with_median = cycle_totals.withColumn("spends", spends).select(
        *cycle_totals.columns,
        F.get("spends", lower_median_index).alias("median_spend"),
        F.size("spends").alias("cycle_count"),
    )
    median = F.col("median_spend")
    has_baseline = (F.col("cycle_count") >= min_cycles) & (median > 0)
    return with_median.filter(
        has_baseline & (F.col("spend_per_cycle") > median * factor)
    )


def find_recurring_payments(
    txns: DataFrame,
    min_gap_days: int = 27,
    max_gap_days: int = 33,
    min_payments: int = 3,
) -> DataFrame:
    """Find subscriptions: consecutive approved purchases of the same amount about a month apart."""
    charge_key = ["card_number", "merch_name", "amount"]
    payment_dates = (
        txns.filter(has_status(APPROVED) & has_type(PURCHASE))
        .select(
            "card_number", "merch_name", F.col("txn_amount").alias("amount"), txn_date()
        )
        .dropna()
        .distinct()
    )
    window = Window.partitionBy(*charge_key).orderBy("txn_date")
    gap_days = F.datediff("txn_date", F.lag("txn_date").over(window))
    new_series_flag = F.when(gap_days.between(min_gap_days, max_gap_days), 0).otherwise(
        1
    )
    return (
        payment_dates.withColumn("breaks", new_series_flag)
        .withColumn("series", F.sum("breaks").over(window))
        .groupBy(*charge_key, "series")
        .agg(
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            F.count("*").alias("payments"),
        )
        .filter(F.col("payments") >= min_payments)
        .drop("series")
    )


def compute_cohort_retention(txns: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts by month of first approved purchase."""
    is_valid_purchase = (
        has_status(APPROVED)
        & has_type(PURCHASE)
        & present("person_name", "txn_datetime")
    )
    months_later = (
        F.months_between("txn_month", "cohort_month").cast("int").alias("months_later")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_later")
    return (
        txns.filter(is_valid_purchase)
        .groupBy("person_name", txn_month())
        .agg(total().alias("spend"))
        .withColumn(
            "cohort_month", F.min("txn_month").over(Window.partitionBy("person_name"))
        )
        .groupBy("cohort_month", months_later)
        .agg(F.count("*").alias("active_customers"), total("spend").alias("spend"))
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .withColumn("retained_share", F.col("active_customers") / F.col("cohort_size"))
    )
