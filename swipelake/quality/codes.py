"""Detect and repair invalid values in coded columns, such as "declined " or "Elecronics".

Reports match strings exactly, so these rows would be filtered out or grouped separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.domain import CODED_FIELDS
from swipelake.functions.conditions import any_of
from swipelake.functions.text import strip

# Allow one edit per this many characters of a code, so "IDR" does not match "INR".
_LETTERS_PER_TYPO = 4
_MAX_TYPOS = 2


def resolve_code(text: Column, codes: Sequence[str]) -> Column:
    """Return the code that matches ``text``, or null if there is no match or it is ambiguous.

    Tries an exact match ignoring case and surrounding whitespace, then falls back to fuzzy matching.
    """
    normalized = F.lower(strip(text))
    valid_codes = F.lit(list(codes))

    def is_fuzzy_match(code: Column) -> Column:
        edit_distance = F.levenshtein(normalized, F.lower(code), _MAX_TYPOS)
        return edit_distance.between(0, F.length(code) / _LETTERS_PER_TYPO)

    exact_matches = F.filter(valid_codes, lambda code: F.lower(code) == normalized)
    fuzzy_matches = F.filter(valid_codes, is_fuzzy_match)
    return F.coalesce(
        F.get(exact_matches, 0),
        F.when(F.size(fuzzy_matches) == 1, F.get(fuzzy_matches, 0)),
    )


def find_invalid_codes(raw_df: DataFrame) -> DataFrame:
    """Return each invalid value in the coded columns with its row count and resolved code."""
    is_invalid = {
        name: ~F.col(name).isin(*codes) for name, codes in CODED_FIELDS.items()
    }
    invalid_counts_df = (
        raw_df.filter(any_of(is_invalid.values()))
        .select(
            *(
                F.when(is_invalid[name], F.col(name)).alias(name)
                for name in CODED_FIELDS
            )
        )
        .unpivot([], list(CODED_FIELDS), "field_name", "field_value")
        .filter(F.isnotnull("field_value"))
        .groupBy("field_name", "field_value")
        .agg(F.count("*").alias("row_count"))
    )
    repair_exprs = (
        F.when(F.col("field_name") == name, resolve_code(F.col("field_value"), codes))
        for name, codes in CODED_FIELDS.items()
    )
    return invalid_counts_df.withColumn("repaired_value", F.coalesce(*repair_exprs))


def with_repaired_codes(txns_df: DataFrame) -> DataFrame:
    """Replace invalid codes that can be resolved, leaving all other values unchanged."""

    def repair_code(value: Column, codes: Sequence[str]) -> Column:
        return F.coalesce(
            F.when(~value.isin(*codes), resolve_code(value, codes)), value
        )

    return txns_df.withColumns(
        {name: repair_code(F.col(name), codes) for name, codes in CODED_FIELDS.items()}
    )
