"""Strict parsers for numbers and timestamps. Invalid input yields null instead of an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from swipelake.domain import TIME_FORMAT

# Spark's casts also accept control characters, non-ASCII digits and partial timestamps, so the
# format is validated first.
_MANTISSA = r"(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"^ *+[+-]?{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})? *+\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Zeros that the cast rejects (0e50) and underflows that take minutes to cast (1e-99999999).
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"^ *+[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d++|{_MANTISSA}[eE]-0*+\d{{5,}}) *+\z"
)


def read_decimal(text: Column, precision: int = 12, scale: int = 2) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow.

    A sign, an exponent and surrounding spaces are allowed; separators and currency symbols are not.
    """
    decimal_type = DecimalType(precision, scale)
    return F.coalesce(
        F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(decimal_type)),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(decimal_type)),
    )


def read_time(text: Column, time_format: str = TIME_FORMAT) -> Column:
    """Parse a timestamp, returning null unless it is valid and exactly matches ``time_format``."""
    if time_format == TIME_FORMAT:
        # Casting is much faster than parsing with a datetime pattern.
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    parsed = F.try_to_timestamp(text, F.lit(time_format))
    return F.when(F.date_format(parsed, time_format) == text, parsed)


def is_unparseable(text: Column, parsed_value: Column) -> Column:
    """Return true if the input is non-null but its parsed value is null."""
    return text.isNotNull() & parsed_value.isNull()
