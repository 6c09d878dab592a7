"""Read a dataset: a folder that stores each input table as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.domain import TRANSACTION_COLUMNS
from swipelake.functions.parsing import read_decimal, read_time
from swipelake.session import configure_session

_LOOKUP_LINE_SCHEMA = "line_id bigint, line_text string"

TABLES = {
    "card_txns": ", ".join(
        f"{name} string" for name in ("job_id", *TRANSACTION_COLUMNS)
    ),
    "landing_lines": "file_path string, line_no bigint, line_text string",
    "job_ledger": (
        "job_id string, job_name string, status string, raw_path string, processed_path string, "
        "created_at timestamp, updated_at timestamp, error_message string"
    ),
    "job_events": (
        "event_seq bigint, job_id string, job_name string, status string, raw_path string, "
        "processed_path string, error_message string, event_time timestamp"
    ),
    "fraud_reviews": (
        "review_id bigint, card_number string, txn_date date, is_fraud boolean, "
        "reviewed_at timestamp"
    ),
    "field_specs": (
        "field_name string, field_pos int, datatype string, max_length int, num_precision int, "
        "num_scale int, date_format string"
    ),
    "person_lines": _LOOKUP_LINE_SCHEMA,
    "card_lines": _LOOKUP_LINE_SCHEMA,
    "company_lines": _LOOKUP_LINE_SCHEMA,
    "merchant_lines": _LOOKUP_LINE_SCHEMA,
}

# By default, file streams ignore files over a week older than the latest, which skips backfills.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table. Timestamps are in UTC, and the session time zone is set to match."""
    configure_session(spark)
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table as a file stream."""
    configure_session(spark)
    reader = spark.readStream.schema(TABLES[name]).options(**UNLIMITED_FILE_AGE_OPTIONS)
    # The file source requires a folder or glob; the braces turn even a single file into a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def cast_transaction_types(raw_txns: DataFrame) -> DataFrame:
    """Parse ``txn_amount`` as a decimal and ``txn_datetime`` as a timestamp."""
    return raw_txns.withColumns(
        {
            "txn_datetime": read_time(F.col("txn_datetime")),
            "txn_amount": read_decimal(F.col("txn_amount")),
        }
    )


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's transactions with typed amount and timestamp columns."""
    return cast_transaction_types(read_table(spark, data_dir, "card_txns"))
