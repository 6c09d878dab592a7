"""Per-job CSV exports of the ten reports for analysts, written for many jobs in one batch.

::

    <root>/run=<run_id>/job_id=<id>/sheet=High_Risk_Txns/part-*
    ...
    <root>/run=<run_id>/job_id=<id>/sheet=Manifest/part-*

Large sheets are split into multiple files, each with a header, ordered by filename. The manifest
is written last, and earlier runs are not modified.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.conditions import is_in_values
from swipelake.functions.money import TOTAL_TYPE
from swipelake.reports.bundle import (
    MANIFEST,
    MANIFEST_SCHEMA,
    SHEET_NUMBERS,
    SHEETS,
    format_for_csv,
)
from swipelake.reports.job_bundles import count_sheets, union_reports
from swipelake.session import stage
from swipelake.sources import files
from swipelake.sources.dataset import TABLES, cast_transaction_types
from swipelake.sources.job_folders import (
    ROWS_PER_FILE,
    csv_writer,
    folder_job_id,
    job_folder,
)
from swipelake.sources.literals import no_rows

# The primary metric column used to verify each sheet's contents.
_METRIC_COLUMNS = {
    "High_Risk_Txns": "txn_amount",
    "Merchant_Performance": "total_revenue",
    "Customer_Segments": "total_spend",
    "Fraud_Alerts": "decline_count",
    "Category_Revenue": "category_revenue",
    "Reversal_Impact": "total_reversed_amount",
    "Bill_Cycle_Anomaly": "spend_per_cycle",
    "Payment_Method": "processed_volume",
    "Geographic_Risk": "avg_declined_amount",
    "Card_Company_Performance": "approved_amount",
}
# Columns holding a row's transaction count. The first one present in a sheet is used.
_COUNT_COLUMNS = (
    "successful_txns",
    "total_txns",
    "txn_count",
    "txn_volume",
    "txns_per_cycle",
    "decline_count",
    "reversal_count",
)


def publish_job_sheets(
    txns: DataFrame, job_ids: Collection[str], root: str
) -> dict[str, str]:
    """Write sheets for each given job that has rows in ``txns`` and return the paths by job ID."""
    spark = txns.sparkSession
    run_dir = f"{root}/run={files.new_run_id()}"
    reports_df = stage(union_reports(txns.filter(is_in_values("job_id", job_ids))))
    manifests_df = stage(count_sheets(reports_df))
    headers = []
    sheet_sizes = manifests_df.groupBy("sheet_name").agg(
        F.sum("sheet_rows"), F.max("sheet_rows")
    )
    sheet_sizes = {
        name: (total_rows, max_rows)
        for name, total_rows, max_rows in sheet_sizes.collect()
    }
    # Each job needs a file even for a tiny sheet, so parallelism cannot depend on data size alone.
    min_partitions = min(len(job_ids), 2 * spark.sparkContext.defaultParallelism)
    for name, sheet in SHEETS.items():
        sheet_df = reports_df.filter(F.col("sheet_no") == SHEET_NUMBERS[name])
        headers.append(",".join(reports_df.schema[name].dataType.names))
        total_rows, max_rows = sheet_sizes.get(name, (0, 0))
        num_partitions = max(min_partitions, total_rows // ROWS_PER_FILE + 1)
        sort_cols = [F.asc_nulls_last("place"), *([name] if sheet.ranked_by else [])]
        if max_rows > ROWS_PER_FILE:
            sheet_df = sheet_df.repartitionByRange(num_partitions, "job_id", *sort_cols)
        else:
            sheet_df = sheet_df.repartition(num_partitions, "job_id")
        labeled_df = sheet_df.withColumn("sheet", F.lit(name))
        sorted_df = labeled_df.sortWithinPartitions("job_id", "sheet", *sort_cols)
        formatted_df = format_for_csv(sorted_df.select("job_id", "sheet", f"{name}.*"))
        csv_writer(formatted_df).partitionBy("job_id", "sheet").save(
            run_dir, mode="append"
        )

    header = F.element_at(F.lit(headers), F.col("sheet_no"))
    empty_sheets_df = manifests_df.filter(F.col("sheet_rows") == 0).select(
        "job_id", "sheet_name", header
    )
    header_writer = empty_sheets_df.toDF("job_id", "sheet", "line").write.partitionBy(
        "job_id", "sheet"
    )
    header_writer.csv(run_dir, mode="append", sep="\t")
    manifests_df.write.partitionBy("job_id", "sheet").parquet(run_dir, mode="append")
    written_paths = {f"{run_dir}/{name}" for name in files.list_names(spark, run_dir)}
    return {
        job_id: job_folder(run_dir, job_id)
        for job_id in job_ids
        if job_folder(run_dir, job_id) in written_paths
    }


def check_sheets(spark: SparkSession, root: str, jobs: DataFrame) -> DataFrame:
    """Compute control totals from the sheets under ``root`` recorded as the output of ``jobs``.

    Return one row per job and sheet with its ``header``, ``sheet_rows``, the total length of its
    first column (``label_chars``), the sum of its primary metric (plus the first and last values
    if ranked), the number of source transactions (``covered_txns``), and the job's ``total_rows``
    from the manifest.
    """
    current_runs_df = jobs.select(
        "job_id", F.regexp_extract("processed_path", ".*/run=([^/]+)/", 1)
    )
    current_runs_df = current_runs_df.toDF("job_id", "run")
    manifests_df = _read(spark, root, MANIFEST_SCHEMA, "parquet").filter(
        F.col("sheet") == MANIFEST
    )
    entries_df = manifests_df.select(
        "job_id", "run", "sheet_no", "sheet_name", "total_rows"
    )
    return (
        entries_df.join(current_runs_df, current_runs_df.columns, "left_semi")
        .join(_read_sheet_totals(spark, root), ["job_id", "run", "sheet_name"])
        .drop("run")
    )


def _read_sheet_totals(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate all sheets in one scan, reading columns as strings and headers as ordinary rows."""
    empty_txns = cast_transaction_types(no_rows(spark, TABLES["card_txns"]))
    sheet_columns = [sheet.report(empty_txns).columns for sheet in SHEETS.values()]
    csv_cols = [f"cell_{index}" for index in range(max(map(len, sheet_columns)))]
    raw_df = _read(
        spark, root, ", ".join(f"{col_name} string" for col_name in csv_cols), "csv"
    )
    raw_df = raw_df.withColumn("place", F.monotonically_increasing_id())

    def select_by_sheet(values: Iterable) -> Column:
        return F.coalesce(
            *(F.when(F.col("sheet") == name, v) for name, v in zip(SHEETS, values))
        )

    def resolve_column(columns: list[str], *candidates: str) -> Column:
        matches = (
            F.col(csv_cols[columns.index(name)])
            for name in candidates
            if name in columns
        )
        return next(matches, F.lit("1"))

    metric_text = select_by_sheet(
        map(resolve_column, sheet_columns, _METRIC_COLUMNS.values())
    )
    metric = metric_text.try_cast(TOTAL_TYPE)
    is_data_row = ~metric_text.eqNullSafe(select_by_sheet(_METRIC_COLUMNS.values()))
    txn_count = select_by_sheet(
        resolve_column(columns, *_COUNT_COLUMNS) for columns in sheet_columns
    ).try_cast("long")
    is_ranked = select_by_sheet(bool(sheet.ranked_by) for sheet in SHEETS.values())
    rank = F.when(is_data_row & is_ranked, F.col("place"))
    group_keys = ["job_id", "run", "sheet", "file"]
    parsed_df = raw_df.select(
        *group_keys,
        F.when(~is_data_row, F.concat_ws(",", *csv_cols)).alias("header"),
        F.length(csv_cols[0]).alias("chars"),
        metric.alias("figure"),
        rank.alias("rank"),
        txn_count.alias("covered"),
    )
    # Grouping by the string columns keeps all aggregates numeric, avoiding sort-based aggregation.
    file_totals_df = parsed_df.groupBy(*group_keys, "header").agg(
        F.count("*").alias("rows"),
        *(F.sum(name).alias(name) for name in ("chars", "figure", "covered")),
        F.min_by("figure", "rank").alias("first"),
        F.max_by("figure", "rank").alias("last"),
    )

    def null_if_header(name: str) -> Column:
        return F.when(F.isnull("header"), F.col(name))

    return file_totals_df.groupBy(
        "job_id", "run", F.col("sheet").alias("sheet_name")
    ).agg(
        F.max("header").alias("header"),
        F.zeroifnull(F.sum(null_if_header("rows"))).alias("sheet_rows"),
        F.zeroifnull(F.sum(null_if_header("chars"))).alias("label_chars"),
        F.sum("figure").cast(TOTAL_TYPE).alias("figure_total"),
        F.min_by("first", null_if_header("file")).alias("first_figure"),
        F.max_by("last", null_if_header("file")).alias("last_figure"),
        F.zeroifnull(F.sum(null_if_header("covered"))).alias("covered_txns"),
    )


def _read(spark: SparkSession, root: str, columns: str, kind: str) -> DataFrame:
    """Read files of format ``kind``, with ``run``, ``job_id``, ``sheet`` and ``file`` columns."""
    schema = f"{columns}, run string, job_id string, sheet string"
    if not files.glob_exists(spark, f"{root}/run=*/job_id=*"):
        return no_rows(spark, f"{schema}, file string")
    df = spark.read.load(root, kind, schema, pathGlobFilter=f"*.{kind}", multiLine=True)
    return df.withColumns(
        {"file": F.col("_metadata.file_name"), "job_id": folder_job_id()}
    )
