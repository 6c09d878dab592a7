"""Compare two versions of the ten reports, such as before and after a correction."""

from collections.abc import Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.reports.bundle import SHEETS


def compare_reports(
    old_reports: Mapping[str, DataFrame], new_reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the unchanged, changed, removed and added rows in each sheet.

    Rows are matched on the sheet's keys using null-safe equality. Transaction-level rows have no
    key, so they are compared as a multiset and never count as changed.
    """

    def union_versions(name: str) -> DataFrame:
        old_df = old_reports[name].withColumn("is_new", F.lit(False))
        return old_df.unionByName(new_reports[name].withColumn("is_new", F.lit(True)))

    return reduce(
        DataFrame.union, (_compare_sheet(name, union_versions(name)) for name in SHEETS)
    )


def impact_of_removal(txns: DataFrame, is_removed: Column) -> DataFrame:
    """Compare reports before and after removing rows, as in ``compare_reports``.

    Each report computes both versions at once.
    """
    versioned_df = txns.withColumn("is_new", F.explode(F.lit([False, True])))
    versioned_df = versioned_df.filter(~(F.col("is_new") & is_removed))
    reports = {
        name: sheet.report(versioned_df, per=["is_new"])
        for name, sheet in SHEETS.items()
    }
    return reduce(DataFrame.union, starmap(_compare_sheet, reports.items()))


def _compare_sheet(name: str, both: DataFrame) -> DataFrame:
    """Compare two versions of a sheet by aggregation, since a join would fan out on duplicates."""
    is_new = F.col("is_new")
    columns = both.drop("is_new").columns
    key_counts_df = (
        both.groupBy(*columns)
        .agg(F.count_if(~is_new).alias("before"), F.count_if(is_new).alias("after"))
        .groupBy(*(SHEETS[name].keys or columns))
        .agg(
            F.sum(F.least("before", "after")).alias("equal"),
            F.sum("before").alias("before"),
            F.sum("after").alias("after"),
        )
    )
    matched_count = F.least("before", "after")
    diff_counts = {
        "unchanged_rows": F.col("equal"),
        "changed_rows": matched_count - F.col("equal"),
        "removed_rows": F.col("before") - matched_count,
        "added_rows": F.col("after") - matched_count,
    }
    return key_counts_df.agg(
        F.lit(name).alias("sheet_name"),
        *(
            F.zeroifnull(F.sum(count)).alias(label)
            for label, count in diff_counts.items()
        ),
    )
