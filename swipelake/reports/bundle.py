"""Report bundles: one dataset for each of the ten reports, plus a manifest that is written last.

::

    <bundle>/sheet=High_Risk_Txns/part-*
    ...
    <bundle>/sheet=Manifest/part-*

A bundle is complete once its manifest exists. Reading a ranked report's files in filename order
preserves its sort order. Per-job bundles use a more compact layout (see ``job_bundles``); the
readers in this module support both layouts.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from swipelake.reports import standard
from swipelake.reports.standard import CUSTOMER, MERCHANT
from swipelake.session import run_concurrently
from swipelake.sources import files
from swipelake.sources.job_folders import csv_writer
from swipelake.sources.literals import create_literal_df

logger = logging.getLogger(__name__)


class Sheet(NamedTuple):
    """The definition of one report in a bundle.

    ``keys`` uniquely identify a row and are empty for transaction-level reports. If ``ranked_by``
    is set, rows are sorted by that column in descending order.
    """

    report: Callable[..., DataFrame]
    keys: Sequence[str] = ()
    ranked_by: str | None = None


# The sheets of a bundle, in order.
SHEETS = {
    "High_Risk_Txns": Sheet(standard.high_risk_transactions),
    "Merchant_Performance": Sheet(
        standard.merchant_performance, MERCHANT, "total_revenue"
    ),
    "Customer_Segments": Sheet(standard.customer_segments, CUSTOMER),
    "Fraud_Alerts": Sheet(standard.fraud_alerts, ("card_number", "txn_date")),
    "Category_Revenue": Sheet(
        standard.category_revenue, ("merch_cat", "city"), "category_revenue"
    ),
    "Reversal_Impact": Sheet(standard.reversal_impact, CUSTOMER),
    "Bill_Cycle_Anomaly": Sheet(
        standard.bill_cycle_anomaly, ("person_name", "bill_cyc")
    ),
    "Payment_Method": Sheet(
        standard.payment_method_efficiency, ("pay_meth",), "processed_volume"
    ),
    "Geographic_Risk": Sheet(standard.geographic_risk, ("city",)),
    "Card_Company_Performance": Sheet(
        standard.card_company_performance, ("card_company",), "approved_amount"
    ),
}
SHEET_NUMBERS = {name: number for number, name in enumerate(SHEETS, start=1)}

WORKBOOK = "Workbook"
MANIFEST = "Manifest"
MANIFEST_SCHEMA = (
    "sheet_no int, sheet_name string, sheet_rows bigint, total_rows bigint"
)

# Spreadsheet output settings: maximum sheet name length and decimal places shown for metrics.
SHEET_NAME_LENGTH = 31
METRIC_DECIMAL_PLACES = 3


def run_reports(txns: DataFrame) -> dict[str, DataFrame]:
    """Return the ten reports as lazily evaluated DataFrames, keyed by sheet name."""
    return {name: sheet.report(txns) for name, sheet in SHEETS.items()}


def sheet_path(bundle_path: str, name: str) -> str:
    """Return the directory of a sheet within a bundle."""
    return f"{bundle_path}/sheet={name}"


def publish_bundle(
    txns: DataFrame,
    root: str,
    reports: Mapping[str, DataFrame] | None = None,
    as_csv: bool = False,
) -> str:
    """Write a bundle to a new run directory under ``root`` and return its path.

    ``reports`` defaults to the ten standard reports over all of ``txns``. If ``as_csv`` is set,
    sheets are written as CSV for use in spreadsheets; the manifest is always Parquet.
    """
    reports = run_reports(txns) if reports is None else reports
    sheets = {name[:SHEET_NAME_LENGTH]: report for name, report in reports.items()}
    if len(sheets) < len(reports) or MANIFEST in sheets:
        raise ValueError(
            f"Sheet names must differ from {MANIFEST}, and from each other within their first "
            f"{SHEET_NAME_LENGTH} characters."
        )
    return _write_bundle(txns.sparkSession, sheets, txns.count, root, as_csv)


def export_as_csv(spark: SparkSession, bundle_path: str, root: str) -> str:
    """Export a regular or per-job Parquet bundle to CSV under ``root`` and return the new path."""
    manifest = sorted(read_manifest(spark, bundle_path).collect())
    sheets = {
        entry.sheet_name: read_sheet(spark, bundle_path, entry.sheet_name)
        for entry in manifest
    }
    return _write_bundle(
        spark, sheets, lambda: manifest[0].total_rows, root, as_csv=True
    )


def read_manifest(spark: SparkSession, bundle_path: str) -> DataFrame:
    """Read a bundle's sheet names and row counts. Raise an error if the bundle is incomplete."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(sheet_path(bundle_path, MANIFEST))


def read_sheet(spark: SparkSession, bundle_path: str, name: str) -> DataFrame:
    """Read one report from a complete Parquet bundle, sorting it if it is ranked."""
    if not files.exists(spark, sheet_path(bundle_path, MANIFEST)):
        raise FileNotFoundError(f"There is no complete bundle at {bundle_path}.")
    if files.exists(spark, sheet_path(bundle_path, name)):
        df = spark.read.parquet(sheet_path(bundle_path, name))
    else:
        workbook_df = spark.read.parquet(sheet_path(bundle_path, WORKBOOK))
        df = workbook_df.filter(F.col("sheet_no") == SHEET_NUMBERS[name]).select(
            f"{name}.*"
        )
    sheet = SHEETS.get(name)
    is_ranked = sheet and sheet.ranked_by in df.columns
    return df.orderBy(F.desc(sheet.ranked_by), *sheet.keys) if is_ranked else df


def read_reports(spark: SparkSession, bundle_path: str) -> dict[str, DataFrame]:
    """Read all ten reports from a complete Parquet bundle, keyed by sheet name."""
    return {name: read_sheet(spark, bundle_path, name) for name in SHEETS}


def format_for_csv(report: DataFrame) -> DataFrame:
    """Round a report's double columns and format them as strings for CSV output."""
    metrics = _round_metrics(report)
    return report.withColumns(
        {name: _format_plain_decimal(metric) for name, metric in metrics.items()}
    )


def _write_bundle(
    spark: SparkSession,
    sheets: Mapping[str, DataFrame],
    count_input_rows: Callable[[], int],
    root: str,
    as_csv: bool,
) -> str:
    bundle_path = f"{root}/run={files.new_run_id()}"
    write_tasks = (
        partial(_write_sheet, report, sheet_path(bundle_path, name), as_csv)
        for name, report in sheets.items()
    )
    total_rows, *row_counts = run_concurrently(spark, [count_input_rows, *write_tasks])
    manifest = [
        {
            "sheet_no": number,
            "sheet_name": name,
            "sheet_rows": count,
            "total_rows": total_rows,
        }
        for number, (name, count) in enumerate(zip(sheets, row_counts), start=1)
    ]
    create_literal_df(spark, manifest, MANIFEST_SCHEMA).write.parquet(
        sheet_path(bundle_path, MANIFEST)
    )
    logger.info(
        "Published %d sheets over %d rows at %s", len(sheets), total_rows, bundle_path
    )
    return bundle_path


def _write_sheet(report: DataFrame, path: str, as_csv: bool) -> int:
    """Write one report and return the row count observed during the write."""
    observation = Observation()
    observed_df = report.observe(observation, F.count("*").alias("rows"))
    if as_csv:
        csv_writer(format_for_csv(observed_df)).save(path)
    else:
        observed_df.withColumns(_round_metrics(report)).write.parquet(path)
    return observation.get["rows"]


def _round_metrics(report: DataFrame) -> dict[str, Column]:
    return {
        name: F.round(name, METRIC_DECIMAL_PLACES)
        for name, dtype in report.dtypes
        if dtype == "double"
    }


def _format_plain_decimal(metric: Column) -> Column:
    """Format a metric as a string, avoiding the scientific notation Spark uses from 1e7 upward."""
    decimal_value = metric.try_cast(f"decimal(38,{METRIC_DECIMAL_PLACES})")
    return F.coalesce(decimal_value.cast("string"), metric.cast("string"))
