"""Generate synthetic transactions by sampling from the lookup lists.

Every value is derived from a hash of the seed, the field and the row number, so the output for a
given seed is deterministic across clusters and task retries.
"""

import math
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.domain import CODED_FIELDS, TIME_FORMAT
from swipelake.operators.joins import Lookup
from swipelake.operators.sequences import block_of, add_sequence_numbers
from swipelake.session import checkpoint, run_concurrently
from swipelake.sources.job_folders import ROWS_PER_FILE
from swipelake.sources.literals import create_literal_df
from swipelake.sources.lookups import LOOKUP_FIELDS, value_weights
from swipelake.sources.schema import FieldSpec

# Amounts range from 0.00 to 99999.99.
_AMOUNTS_IN_PAISE = 10_000_000

# Synthetic city names concatenate one part from each tuple.
_CITY_PARTS = (
    ("Amra", "Bela", "Chani", "Dhara", "Gova", "Hima", "Kesa", "Mali", "Nira", "Tira"),
    ("", "dev", "jal", "kal", "man", "ran", "sun", "vel"),
    ("bad", "garh", "kot", "nagar", "palli", "pur"),
)


def generate_transactions(
    lookups: DataFrame, specs: Sequence[FieldSpec], row_count: int, seed: int, year: int
) -> DataFrame:
    """Generate ``row_count`` transactions in one calendar year, with the schema given by ``specs``.

    ``lookups`` holds the lookup list values; see ``swipelake.sources.lookups``. All fields are
    sampled independently. Fields that are not transaction columns are null.
    """
    spark = lookups.sparkSession

    def sample_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{seed}/{salt}"), "id"), F.lit(upper_bound))

    def sample_value(salt: str, choices: Sequence[str]) -> Column:
        return F.get(F.lit(list(choices)), sample_int(salt, len(choices)).cast("int"))

    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_FILE)
    )
    rows = spark.range(0, row_count, 1, num_partitions)

    lookup_fields = [spec.name for spec in specs if spec.name in LOOKUP_FIELDS.values()]
    for name, lookup in zip(
        lookup_fields, _build_indexed_lookups(lookups, lookup_fields)
    ):
        if lookup.row_count == 0:
            raise ValueError(f"The lookup list for {name} has no values.")
        with_position = rows.withColumn(
            "position", sample_int(name, lookup.row_count) + 1
        )
        rows = lookup.join(with_position, list_value=name).drop("position")

    start, end = (
        int(datetime(year + offset, 1, 1, tzinfo=UTC).timestamp()) for offset in (0, 1)
    )
    account_digits = F.lpad(sample_int("acct_num", 10**14).cast("string"), 14, "0")
    column_exprs = {
        **{name: F.col(name) for name in lookup_fields},
        **{name: sample_value(name, choices) for name, choices in CODED_FIELDS.items()},
        "acct_num": F.concat(F.lit("ZZ00SWPL"), account_digits),
        "city": F.concat(
            *(
                sample_value(f"city{index}", part)
                for index, part in enumerate(_CITY_PARTS)
            )
        ),
        "txn_amount": sample_int("txn_amount", _AMOUNTS_IN_PAISE).cast("decimal(7,0)")
        * F.expr("0.01"),
        "txn_datetime": F.timestamp_seconds(
            start + sample_int("txn_datetime", end - start)
        ),
    }
    return rows.select(
        *(
            _cast_to_spec(column_exprs.get(spec.name, F.lit(None)), spec)
            for spec in specs
        )
    )


def expected_shares(lookups: DataFrame) -> DataFrame:
    """Return the sampling probability of each value of the lookup and coded fields."""
    coded_weights = create_literal_df(
        lookups.sparkSession,
        (
            {"field_name": name, "field_value": value, "weight": 1 / len(choices)}
            for name, choices in CODED_FIELDS.items()
            for value in choices
        ),
        "field_name string, field_value string, weight double",
    )
    lookup_weights = value_weights(lookups).withColumnRenamed(
        "list_value", "field_value"
    )
    return lookup_weights.select(*coded_weights.columns).unionByName(coded_weights)


def _build_indexed_lookups(lookups: DataFrame, fields: Sequence[str]) -> list[Lookup]:
    """Build one lookup per field, keyed by position, so small lists are broadcast independently."""
    indexed = add_sequence_numbers(
        lookups, ["field_name"], ["line_id", "list_value"], block_of("line_id")
    )
    indexed = checkpoint(indexed.select("field_name", "position", "list_value"))
    field_dfs = (
        indexed.filter(F.col("field_name") == name).drop("field_name")
        for name in fields
    )
    return run_concurrently(
        lookups.sparkSession, (partial(Lookup, df, ["position"]) for df in field_dfs)
    )


def _cast_to_spec(value: Column, spec: FieldSpec) -> Column:
    if spec.name == "txn_datetime" and spec.datatype != "TIMESTAMP":
        value = F.date_format(value, spec.date_format or TIME_FORMAT)
    return value.try_cast(spec.spark_type).alias(spec.name)
