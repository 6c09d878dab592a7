"""Queries that run the extraction, ingestion and report jobs against a dataset.

Each job writes under ``root`` and builds its result by reading that output back. Rerunning with the
same root does only the remaining work. If no root is given, a new one is used in the shared folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.domain import CODED_FIELDS, EXTRACTED, RUNNING, TRANSACTION_COLUMNS
from swipelake.functions.money import coalesce_zero, total
from swipelake.functions.parsing import read_decimal
from swipelake.ledger.events import get_latest_state
from swipelake.ledger.store import JobLedger
from swipelake.plans.extraction import ROWS_PER_JOB, extract
from swipelake.plans.ingestion import ingest_lines
from swipelake.plans.job_sources import (
    LandingSource,
    TableSource,
    lines_at_raw_paths,
    lines_in_job_folders,
)
from swipelake.plans.reporting import report_on_waiting_jobs
from swipelake.plans.workflow import run_workflow
from swipelake.reports.job_bundles import read_job_manifests
from swipelake.reports.job_sheets import check_sheets
from swipelake.session import run_folder
from swipelake.sources import job_folders, landing
from swipelake.sources.dataset import (
    read_table,
    read_transactions,
    cast_transaction_types,
)
from swipelake.sources.generator import expected_shares
from swipelake.sources.lookups import LOOKUP_FIELDS, read_lookup_tables, value_weights
from swipelake.sources.schema import specs_from_table


def lookup_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned values of the four lookup lists with their sampling weights."""
    weights_df = value_weights(read_lookup_tables(spark, data_dir))
    return weights_df.select("list_name", "list_value", "line_count", "weight")


def extraction_job(
    spark: SparkSession,
    data_dir: str,
    row_count: int = ROWS_PER_JOB,
    seed: int = 0,
    root: str | None = None,
) -> DataFrame:
    """Extract one delivery and compare its observed and expected value frequencies."""
    root = root or run_folder(spark, "extraction")
    specs = specs_from_table(read_table(spark, data_dir, "field_specs"))
    lookups_df = read_lookup_tables(spark, data_dir)
    ledger = JobLedger(spark, f"{root}/ledger")
    delivery = extract(ledger, f"{root}/raw", specs, lookups_df, row_count, seed)

    written_df = job_folders.read_job(
        spark, delivery.raw_path, [spec.name for spec in specs]
    )
    fields = [
        name
        for name in (*LOOKUP_FIELDS.values(), *CODED_FIELDS)
        if name in written_df.columns
    ]
    key_columns = ["field_name", "field_value"]
    observed_df = (
        written_df.unpivot([], fields, *key_columns).groupBy(*key_columns).count()
    )
    expected_df = expected_shares(lookups_df).filter(F.col("field_name").isin(fields))
    return expected_df.join(observed_df, key_columns, "left").select(
        *key_columns,
        (F.col("weight") * row_count).alias("expected_rows"),
        F.zeroifnull("count").alias("drawn_rows"),
    )


def raw_csv_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export transactions to per-job CSV folders and return control totals of the output."""
    root = root or run_folder(spark, "raw")
    raw_df = read_table(spark, data_dir, "card_txns")
    job_folders.write_jobs(
        raw_df.withColumn("txn_amount", read_decimal(F.col("txn_amount"))), root
    )
    written_df = cast_transaction_types(job_folders.read_jobs(spark, root))
    return written_df.groupBy("job_id").agg(
        F.count("*").alias("row_count"),
        F.count("txn_amount").alias("amount_count"),
        total().alias("total_amount"),
        F.zeroifnull(F.sum(F.length("merch_name"))).alias("merchant_chars"),
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the files under the raw root and report schema drift in their headers."""
    return landing.audit_files(read_table(spark, data_dir, "landing_lines"))


def csv_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the delivered files that match the declared header and return the typed table."""
    lines_df = read_table(spark, data_dir, "landing_lines")
    tables = ingest_lines(lines_df, root or run_folder(spark, "ingested"))
    return tables.transactions.read().select("job_id", *TRANSACTION_COLUMNS)


def schema_evolution_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest delivered files by column name and return the columns that often vary by feed."""
    root = root or run_folder(spark, "ingested")
    lines_df = read_table(spark, data_dir, "landing_lines")
    loaded_df = ingest_lines(lines_df, root, match_by_name=True).transactions.read()
    # The "channel" column is absent if no file contains it, or if "Channel" was seen first.
    channel = F.col("channel") if "channel" in loaded_df.columns else F.lit(None)
    return loaded_df.select(
        "file_path",
        "job_id",
        "person_name",
        "card_number",
        "txn_datetime",
        "txn_amount",
        "currency",
        "txn_status",
        F.coalesce(channel, F.col(landing.OTHER_COLUMNS)["channel"]).alias("channel"),
    )


def transformation_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Generate reports for all pending jobs and return the bundle manifests."""
    root = root or run_folder(spark, "reporting")
    txns_df = read_transactions(spark, data_dir)
    ledger = _get_or_create_ledger(root, read_table(spark, data_dir, "job_ledger"))
    report_on_waiting_jobs(ledger, TableSource(txns_df, ledger), f"{root}/bundles")
    return read_job_manifests(spark, f"{root}/bundles").drop("sheet_no")


def transformation_restart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Restart the report job from a stopped worker's ledger and return old and new job states."""
    root = root or run_folder(spark, "reporting")
    txns_df = read_transactions(spark, data_dir)
    bundles_root = f"{root}/bundles"
    ledger = _get_or_create_ledger(root, read_table(spark, data_dir, "job_ledger"))
    old_status_df = ledger.jobs().select("job_id", F.col("status").alias("old_status"))
    report_on_waiting_jobs(
        ledger, TableSource(txns_df, ledger, True), bundles_root, take_over=True
    )

    processed_df = (
        read_job_manifests(spark, bundles_root)
        .select("job_id", "total_rows")
        .distinct()
    )
    was_run = F.col("old_status").isin(EXTRACTED, RUNNING)
    return (
        old_status_df.join(ledger.jobs(), "job_id")
        .join(processed_df, "job_id", "left")
        .select(
            "job_id",
            "old_status",
            "status",
            F.when(was_run, F.zeroifnull("total_rows")).alias("rows_processed"),
            F.isnotnull("processed_path").alias("has_output"),
            F.isnotnull("error_message").alias("has_error"),
        )
    )


def landing_to_reports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build bundles from raw files for jobs last marked EXTRACTED and return per-job summaries."""
    root = root or run_folder(spark, "reporting")
    lines_df = read_table(spark, data_dir, "landing_lines")
    events_df = read_table(spark, data_dir, "job_events")
    ledger = _get_or_create_ledger(root, get_latest_state(events_df))
    pending_df = ledger.jobs().filter(F.col("status") == EXTRACTED).select("job_id")
    source = LandingSource(spark, lines_in_job_folders(lines_df), root)
    report_on_waiting_jobs(ledger, source, f"{root}/bundles")

    def get_sheet_row_count(sheet_name: str) -> Column:
        return F.max(F.when(F.col("sheet_name") == sheet_name, F.col("sheet_rows")))

    manifests_df = read_job_manifests(spark, f"{root}/bundles")
    summary_df = manifests_df.groupBy("job_id").agg(
        F.max("total_rows").alias("total_rows"),
        get_sheet_row_count("High_Risk_Txns").alias("high_risk_rows"),
        get_sheet_row_count("Fraud_Alerts").alias("fraud_alerts"),
    )
    count_columns = [
        "accepted_files",
        "rejected_files",
        "total_rows",
        "high_risk_rows",
        "fraud_alerts",
    ]
    return (
        pending_df.join(ledger.jobs(), "job_id")
        .join(source.intake().read(), "job_id", "left")
        .join(summary_df, "job_id", "left")
        .fillna(0, count_columns)
        .withColumn("approved_amount", coalesce_zero(F.col("approved_amount")))
        .select("job_id", *count_columns, "approved_amount", "status")
    )


def raw_path_reports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Generate reports for each pending job from the files at its ledger ``raw_path``."""
    root = root or run_folder(spark, "reporting")
    ledger = _get_or_create_ledger(root, read_table(spark, data_dir, "job_ledger"))
    ledger.apply_events(read_table(spark, data_dir, "job_events"))
    pending_df = ledger.jobs().filter(F.col("status") == EXTRACTED).select("job_id")
    delivery_reader = lines_at_raw_paths(read_table(spark, data_dir, "landing_lines"))
    source = LandingSource(spark, delivery_reader, root)
    report_on_waiting_jobs(ledger, source, f"{root}/bundles")

    processed_df = read_job_manifests(spark, f"{root}/bundles").select(
        "job_id", "total_rows"
    )
    data_file_count = F.zeroifnull(F.col("accepted_files") + F.col("rejected_files"))
    failure_reason = (
        F.when(F.isnull("raw_path"), "no_path")
        .when(data_file_count == 0, "no_files")
        .when(F.isnull("total_rows"), "no_rows")
    )
    return (
        pending_df.join(ledger.jobs(), "job_id")
        .join(source.intake().read(), "job_id", "left")
        .join(processed_df.distinct(), "job_id", "left")
        .select(
            "job_id",
            "raw_path",
            data_file_count.alias("data_files"),
            F.zeroifnull("total_rows").alias("total_rows"),
            coalesce_zero(F.col("approved_amount")).alias("approved_amount"),
            failure_reason.alias("failure"),
            "status",
        )
    )


def report_sheets_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export ten CSV sheets per pending job and return control totals of the output."""
    root = root or run_folder(spark, "reporting")
    ledger = _get_or_create_ledger(root, read_table(spark, data_dir, "job_ledger"))
    source = TableSource(read_transactions(spark, data_dir), ledger)
    report_on_waiting_jobs(ledger, source, f"{root}/sheets", as_csv=True)
    return check_sheets(spark, f"{root}/sheets", ledger.jobs()).select(
        "job_id",
        "sheet_no",
        "sheet_name",
        "header",
        "sheet_rows",
        "label_chars",
        "figure_total",
        "first_figure",
        "last_figure",
    )


def extraction_to_sheets(
    spark: SparkSession,
    data_dir: str,
    row_count: int = ROWS_PER_JOB,
    seed: int = 0,
    root: str | None = None,
) -> DataFrame:
    """Run the end-to-end workflow for one new delivery and return each CSV sheet's coverage."""
    root = root or run_folder(spark, "workflow")
    ledger = JobLedger(spark, f"{root}/ledger")
    specs = specs_from_table(read_table(spark, data_dir, "field_specs"))
    lookups_df = read_lookup_tables(spark, data_dir)
    outcome = run_workflow(
        ledger, f"{root}/raw", root, specs, lookups_df, row_count, seed
    )
    job_df = ledger.jobs().filter(F.col("job_id") == outcome.job_id)
    return (
        check_sheets(spark, f"{root}/sheets", job_df)
        .join(job_df, "job_id")
        .select(
            "sheet_no",
            "sheet_name",
            "status",
            "total_rows",
            "sheet_rows",
            "covered_txns",
        )
    )


def _get_or_create_ledger(root: str, jobs_df: DataFrame) -> JobLedger:
    """Return the ledger under ``root``, initialising it from ``jobs_df`` on the first run."""
    return JobLedger.create(f"{root}/ledger", jobs_df, exist_ok=True)
