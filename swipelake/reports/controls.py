"""Control totals that reconcile a stored bundle's sheets with the source transactions."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.domain import APPROVED, DECLINED, PENDING, REVERSED
from swipelake.functions.conditions import has_status
from swipelake.functions.money import TOTAL_TYPE, coalesce_zero
from swipelake.reports.bundle import read_sheet

# Sheets store doubles, which are accurate to the paisa only up to about ten trillion rupees.
_RELATIVE_TOLERANCE = 1e-15


class Control(NamedTuple):
    """A column whose sum must match the source "rows" or "amount" for ``statuses`` (default all)."""

    column: str
    measure: str
    statuses: tuple[str, ...] = ()


# Controls for each summary sheet. Sheets that only list findings are not reconciled.
CONTROLS = {
    "Merchant_Performance": (
        Control("total_txns", "rows"),
        Control("total_revenue", "amount"),
    ),
    "Customer_Segments": (
        Control("txn_count", "rows", (APPROVED,)),
        Control("total_spend", "amount", (APPROVED,)),
    ),
    "Category_Revenue": (
        Control("txn_volume", "rows", (APPROVED, PENDING)),
        Control("category_revenue", "amount", (APPROVED, PENDING)),
    ),
    "Reversal_Impact": (
        Control("reversal_count", "rows", (REVERSED,)),
        Control("total_reversed_amount", "amount", (REVERSED,)),
    ),
    "Payment_Method": (Control("successful_txns", "rows", (APPROVED,)),),
    "Geographic_Risk": (Control("decline_count", "rows", (DECLINED,)),),
    "Card_Company_Performance": (
        Control("total_txns", "rows"),
        Control("approved_amount", "amount", (APPROVED,)),
        Control("declined_amount", "amount", (DECLINED,)),
    ),
}


def control_totals(txns: DataFrame, bundle_path: str) -> DataFrame:
    """Return each control's total in a Parquet bundle and in ``txns``, and whether they match.

    Totals differ if a sheet is missing files, or if rows were delivered or rolled back after the
    bundle was published.
    """

    def compute_sheet_totals(name: str) -> DataFrame:
        sheet_exprs = {
            (name, c.column): F.col(c.column).cast(TOTAL_TYPE) for c in CONTROLS[name]
        }
        return _aggregate_totals(
            read_sheet(txns.sparkSession, bundle_path, name), sheet_exprs, "sheet_total"
        )

    def build_input_expr(control: Control) -> Column:
        value = F.col(control.measure)
        return (
            F.when(has_status(*control.statuses), value) if control.statuses else value
        )

    status_totals_df = txns.groupBy("txn_status").agg(
        F.count("*").alias("rows"), F.sum("txn_amount").alias("amount")
    )
    input_exprs = {
        (name, c.column): build_input_expr(c)
        for name in CONTROLS
        for c in CONTROLS[name]
    }
    comparison_df = reduce(DataFrame.union, map(compute_sheet_totals, CONTROLS)).join(
        _aggregate_totals(status_totals_df, input_exprs, "input_total"),
        ["sheet_name", "column_name"],
    )
    abs_diff = F.abs(F.col("sheet_total") - F.col("input_total"))
    return comparison_df.withColumn(
        "agrees", abs_diff <= F.abs("input_total") * _RELATIVE_TOLERANCE
    )


def _aggregate_totals(
    df: DataFrame, exprs: dict[tuple[str, str], Column], output_col: str
) -> DataFrame:
    """Sum all expressions in a single aggregation, returning one row per sheet and column."""
    entries = (
        F.struct(F.lit(sheet), F.lit(column), coalesce_zero(F.sum(expr)))
        for (sheet, column), expr in exprs.items()
    )
    totals_df = df.agg(F.array(*entries).alias("entries"))
    return totals_df.select(F.inline("entries")).toDF(
        "sheet_name", "column_name", output_col
    )
