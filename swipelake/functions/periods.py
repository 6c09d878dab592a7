"""Column expressions for dates, months and billing cycles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipelake.domain import BILLING_CYCLES

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def txn_date(timestamp_col: str = "txn_datetime") -> Column:
    """Return the transaction date, aliased as ``txn_date``."""
    return F.to_date(timestamp_col).alias("txn_date")


def txn_month(timestamp_col: str = "txn_datetime") -> Column:
    """Return the first day of the transaction's month, aliased as ``txn_month``."""
    return F.trunc(F.to_date(timestamp_col), "month").alias("txn_month")


def cycle_number(cycle: Column) -> Column:
    """Map a capitalised full English month name to 1-12, and any other value to null."""
    position = F.array_position(F.lit(list(BILLING_CYCLES)), cycle)
    return F.nullif(position, F.lit(0)).cast("int")
