"""A star schema for dashboards: transaction facts with card, merchant, city and date dimensions.

Surrogate keys are derived from natural keys, so they are stable across loads and can be assigned
to facts without a join or a sequence. Null is treated as a regular dimension member.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.money import total
from swipelake.functions.periods import txn_date, txn_month
from swipelake.functions.text import fingerprint
from swipelake.operators.joins import Lookup
from swipelake.session import checkpoint, run_concurrently
from swipelake.sources.versioned import VersionedTable

# Natural key columns for each dimension.
DIMENSIONS = {
    "card": ("card_number", "card_company"),
    "merchant": ("merch_name", "merch_cat"),
    "city": ("city",),
    "date": ("txn_date",),
}
FACT_COLUMNS = (
    "job_id",
    "txn_datetime",
    "txn_amount",
    "currency",
    "pay_meth",
    "txn_type",
    "bill_cyc",
    "txn_status",
)


class IntegrityError(RuntimeError):
    """Raised when a fact's foreign key does not match exactly one dimension row."""


class StarSchema:
    """A fact table and four dimension tables stored under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def facts(self) -> VersionedTable:
        """Open the fact table: one row per transaction, partitioned by ``txn_month``."""
        return VersionedTable.open(
            self.spark, f"{self.root}/fact_transaction", "txn_month"
        )

    def dimension(self, name: str) -> VersionedTable:
        """Open a dimension table: one row per member, keyed by ``<name>_key``."""
        return VersionedTable.open(self.spark, f"{self.root}/dim_{name}")

    def load(self, txns: DataFrame) -> None:
        """Overwrite the fact table and insert new dimension members.

        Facts are committed only after the referential integrity check passes. Dimensions are
        append-only, so foreign keys stay valid in every version of the fact table.
        """
        dated_txns = txns.select("*", txn_date())
        facts = dated_txns.select(*map(_key, DIMENSIONS), *FACT_COLUMNS, txn_month())
        writes = [
            partial(self.facts().overwrite, facts),
            partial(self._add_all_members, dated_txns),
        ]
        staged_facts, _ = run_concurrently(self.spark, writes)
        self.check(staged_facts.read())
        staged_facts.commit()

    def check(self, facts: DataFrame) -> None:
        """Raise unless every foreign key in ``facts`` matches exactly one dimension row."""
        foreign_keys = _get_distinct_values(
            facts, {name: [f"{name}_key"] for name in DIMENSIONS}
        )

        def find_violations(name: str) -> DataFrame:
            key = f"{name}_key"
            unique_keys = (
                self.dimension(name)
                .read()
                .groupBy(key)
                .count()
                .filter(F.col("count") == 1)
            )
            invalid_keys = foreign_keys[name].join(unique_keys, key, "left_anti")
            return invalid_keys.select(F.lit(name).alias("dimension"))

        violations = reduce(DataFrame.union, map(find_violations, DIMENSIONS))
        if counts := dict(violations.groupBy("dimension").count().collect()):
            raise IntegrityError(
                f"Keys without exactly one member, by dimension: {counts}"
            )

    def monthly_summary(self) -> DataFrame:
        """Return volume and distinct dimension key counts by month, card company and category."""
        attributes = {"card": "card_company", "merchant": "merch_cat"}

        def build_lookup(name: str) -> Lookup:
            members = (
                self.dimension(name).read().select(f"{name}_key", attributes[name])
            )
            return Lookup(members, [f"{name}_key"])

        counted_dims = ("card", "merchant", "city")
        keys = (f"{name}_key" for name in counted_dims)
        grouped_facts = self.facts().read().groupBy("txn_month", *keys)
        summary_df = grouped_facts.agg(
            F.count("*").alias("txns"), total().alias("amount")
        )
        for lookup in run_concurrently(
            self.spark, (partial(build_lookup, name) for name in attributes)
        ):
            summary_df = lookup.join(summary_df, "inner")
        return summary_df.groupBy("txn_month", *attributes.values()).agg(
            F.sum("txns").alias("txn_count"),
            total("amount").alias("total_amount"),
            *(
                F.count_distinct(f"{name}_key").alias(f"{name}_count")
                for name in counted_dims
            ),
        )

    def _add_all_members(self, dated_txns: DataFrame) -> None:
        natural_keys = _get_distinct_values(dated_txns, DIMENSIONS)
        run_concurrently(
            self.spark,
            (partial(self._add_members, *item) for item in natural_keys.items()),
        )

    def _add_members(self, name: str, natural_keys: DataFrame) -> None:
        members = natural_keys.select(_key(name), "*")
        if name == "date":
            members = members.select(
                "*",
                txn_month("txn_date"),
                F.year("txn_date").alias("year"),
                F.quarter("txn_date").alias("quarter"),
                F.date_format("txn_date", "EEEE").alias("weekday"),
            )
        table = self.dimension(name)
        if table.version:
            members = members.join(table.read(), f"{name}_key", "left_anti")
        table.append(members).commit()


def _get_distinct_values(
    df: DataFrame, column_sets: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Return the distinct values of each named column set, computed in a single pass."""
    grouped = df.groupingSets(
        [list(cols) for cols in column_sets.values()], *chain(*column_sets.values())
    )
    set_name = F.coalesce(
        *(F.when(F.grouping(cols[0]) == 0, name) for name, cols in column_sets.items())
    )
    distinct_df = checkpoint(grouped.agg(set_name.alias("set")))
    return {
        name: distinct_df.filter(F.col("set") == name).select(*cols)
        for name, cols in column_sets.items()
    }


def _key(dimension: str) -> Column:
    if dimension == "date":
        date_key = (
            F.year("txn_date") * 10_000 + F.month("txn_date") * 100 + F.day("txn_date")
        )
        return F.zeroifnull(date_key).alias("date_key")
    return fingerprint(*DIMENSIONS[dimension]).alias(f"{dimension}_key")
