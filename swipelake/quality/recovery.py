"""Recover quarantined rows whose values are correct but in a nonstandard format.

Values are never imputed or truncated: "N/A", February 30 and overlong strings remain rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.domain import TRANSACTION_COLUMNS
from swipelake.functions.money import coalesce_zero, total
from swipelake.functions.text import strip
from swipelake.quality.rules import ValidationResult, validate
from swipelake.session import stage
from swipelake.sources.schema import FieldSpec

# Matches a rupee amount with optional currency prefix and Western or Indian digit grouping.
_RUPEE_AMOUNT_PATTERN = (
    r"^(?:₹|Rs\.?|INR)? *+([+-]?(?:\d++|\d{1,3}(?:,\d{2,3}){0,4},\d{3})(?:\.\d++)?)\z"
)

# Regex replacements that convert the feeds' alternative timestamp formats to the declared format.
_TIMESTAMP_REWRITES = {
    r"^(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)Z?\z": "$1 $2",
    r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z": "$3-$2-$1 $4:00",
    r"^(\d{4}-\d\d-\d\d)\z": "$1 00:00:00",
}


def normalize_formats(raw_df: DataFrame) -> DataFrame:
    """Trim raw transaction values and convert numbers and timestamps to the declared formats.

    Slash-separated dates are treated as day-first, and dates without a time default to midnight.
    """
    trimmed_df = raw_df.withColumns(
        {name: strip(F.col(name)) for name in TRANSACTION_COLUMNS}
    )
    return trimmed_df.withColumns(
        {
            "acct_num": F.translate("acct_num", " -", ""),
            "card_number": F.translate("card_number", " -", ""),
            "txn_amount": _normalize_amount(F.col("txn_amount")),
            "txn_datetime": _normalize_timestamp(F.col("txn_datetime")),
        }
    )


def recover(
    quarantine_df: DataFrame, specs: Sequence[FieldSpec], root: str
) -> ValidationResult:
    """Normalize and revalidate quarantined rows, writing new valid and quarantine tables.

    The original rejection reasons are kept in ``first_reasons``. The source table is not modified.
    """
    normalized_df = normalize_formats(
        quarantine_df.withColumnRenamed("reasons", "first_reasons")
    )
    return validate(stage(normalized_df), specs, root)


def recovery_summary(result: ValidationResult) -> DataFrame:
    """Summarize quarantined rows, recovered rows and recovered amount per set of reasons."""
    passed_df = result.valid.read().select(
        "first_reasons", "txn_amount", F.lit(1).alias("passed")
    )
    failed_df = result.quarantine.read().select("first_reasons")
    return (
        passed_df.unionByName(failed_df, allowMissingColumns=True)
        .groupBy(F.col("first_reasons").alias("reasons"))
        .agg(
            F.count("*").alias("quarantined_rows"),
            F.count("passed").alias("recovered_rows"),
            coalesce_zero(total()).alias("recovered_amount"),
        )
    )


def _normalize_amount(text: Column) -> Column:
    number = F.translate(F.regexp_extract(text, _RUPEE_AMOUNT_PATTERN, 1), ",", "")
    return F.when(text.rlike(_RUPEE_AMOUNT_PATTERN), number).otherwise(text)


def _normalize_timestamp(text: Column) -> Column:
    for pattern, replacement in _TIMESTAMP_REWRITES.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text
