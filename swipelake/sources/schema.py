"""Load a delivery's declared schema from a JSON file or the ``field_specs`` table."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from swipelake.domain import TIME_FORMAT
from swipelake.functions.parsing import read_decimal, read_time
from swipelake.sources import files

# Supported data types. Any other type name is treated as STRING.
DATATYPES = ("STRING", "INTEGER", "DECIMAL", "TIMESTAMP")


@dataclass(frozen=True)
class FieldSpec:
    """A column definition. Constraints set to None are not enforced."""

    name: str
    datatype: str = "STRING"
    max_length: int | None = None
    precision: int | None = None
    scale: int | None = None
    date_format: str | None = None

    @property
    def is_decimal(self) -> bool:
        """Whether the field is a decimal with both precision and scale specified."""
        return self.datatype == "DECIMAL" and None not in (self.precision, self.scale)

    @property
    def spark_type(self) -> DataType:
        """The Spark data type of the field as delivered."""
        if self.is_decimal:
            return DecimalType(self.precision, self.scale)
        simple_types = {"INTEGER": IntegerType(), "TIMESTAMP": TimestampType()}
        return simple_types.get(self.datatype, StringType())

    def read(self, text: Column) -> Column:
        """Parse raw text, returning null if invalid. Fields with a date format yield timestamps."""
        if self.is_decimal:
            return read_decimal(text, self.precision, self.scale)
        if self.date_format or self.datatype == "TIMESTAMP":
            return read_time(text, self.date_format or TIME_FORMAT)
        return text.try_cast(self.spark_type)


def specs_from_json(
    spark: SparkSession, path: str, strict: bool = False
) -> list[FieldSpec]:
    """Read field specs from JSON. Unknown types raise if ``strict``, else default to string."""
    specs = [
        FieldSpec(
            name=entry["field_name"],
            datatype=entry["datatype"],
            max_length=entry.get("maxLength"),
            precision=entry.get("precision"),
            scale=entry.get("scale"),
            date_format=entry.get("dateFormat"),
        )
        for entry in json.loads(files.read_text(spark, path))
    ]
    unknown = [
        f"{spec.name} ({spec.datatype})"
        for spec in specs
        if spec.datatype not in DATATYPES
    ]
    if strict and unknown:
        raise ValueError(f"Unknown datatypes in {path}: {', '.join(unknown)}")
    return specs


def specs_from_table(field_specs_df: DataFrame) -> list[FieldSpec]:
    """Return field specs in column order from a ``field_specs`` table with one row per column."""
    rows = sorted(
        field_specs_df.collect(), key=lambda row: (row.field_pos, row.field_name)
    )
    return [
        FieldSpec(
            name=row.field_name,
            datatype=row.datatype,
            max_length=row.max_length,
            precision=row.num_precision,
            scale=row.num_scale,
            date_format=row.date_format,
        )
        for row in rows
    ]


def struct_type(specs: Sequence[FieldSpec]) -> StructType:
    """Build the Spark schema of a delivery. All fields are nullable."""
    return StructType([StructField(spec.name, spec.spark_type) for spec in specs])
