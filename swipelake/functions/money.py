"""Exact arithmetic on monetary amounts.

Amounts are computed as decimals, so results do not depend on how rows are partitioned.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(22, 2)

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def total(column: str = "txn_amount", where: Column | None = None) -> Column:
    """Sum the amounts, optionally filtered by ``where``. Return null if there are none."""
    amount = F.col(column) if where is None else F.when(where, F.col(column))
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(amount: Column) -> Column:
    """Replace a null total with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def mean_amount(amount_sum: Column, amount_count: Column) -> Column:
    """Compute a mean rounded to two decimal places.

    ``avg`` would reduce it to six places first, which can cause double-rounding errors.
    """
    return F.round(F.try_divide(amount_sum, amount_count), 2)


def mean(where: Column | None = None) -> Column:
    """Compute the mean of the non-null transaction amounts, rounded to two decimal places."""
    amount = (
        F.col("txn_amount") if where is None else F.when(where, F.col("txn_amount"))
    )
    return mean_amount(F.sum(amount), F.count(amount))


def percentage(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return one count as a percentage of another, rounded to ``scale`` decimal places."""
    return F.round(
        F.try_divide(numerator.cast("decimal(20,0)") * 100, denominator), scale
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def truncate_to_int(value: Column) -> Column:
    """Truncate a number toward zero, clamping to the int range instead of failing on overflow."""
    return (
        F.when(value > _INT_MAX, _INT_MAX)
        .when(value < _INT_MIN, _INT_MIN)
        .otherwise(value.try_cast("int"))
    )
