"""Shared row predicates. String comparisons are case- and whitespace-sensitive."""

import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Return true if every condition holds."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if at least one condition holds."""
    return reduce(operator.or_, conditions, F.lit(False))


def present(*columns: str) -> Column:
    """Return true if all the given columns are non-null."""
    return all_of(F.isnotnull(column) for column in columns)


def is_in_values(column: str, values: Collection) -> Column:
    """Build an ``isin`` predicate for large string collections without one JVM call per value."""
    if not values or not all(isinstance(value, str) for value in values):
        return F.col(column).isin(*values)
    # Hex literals need no escaping. The optimizer constant-folds them back into a set.
    sql_literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values
    )
    return F.expr(f"`{column}` IN ({sql_literals})")


def has_status(*statuses: str) -> Column:
    """Return true for transactions with any of the given statuses."""
    return F.col("txn_status").isin(*statuses)


def has_type(*types: str) -> Column:
    """Return true for transactions of any of the given types."""
    return F.col("txn_type").isin(*types)
