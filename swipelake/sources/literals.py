"""Build small DataFrames from driver-side values, such as job outcomes."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Embed rows as a plan literal. Unlike ``createDataFrame``, this starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    values = F.from_json(F.lit(json.dumps(list(rows))), ArrayType(schema))
    return spark.range(0, 1, 1, 1).select(F.inline(values))


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return create_literal_df(spark, [], schema).limit(0)
