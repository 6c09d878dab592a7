"""Test data builders. All people, cards, accounts and merchants are synthetic."""

import re
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from swipelake.domain import TIME_FORMAT, TRANSACTION_COLUMNS
from swipelake.sources.dataset import TABLES, cast_transaction_types

HEADER = ",".join(TRANSACTION_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}

_TXN_DEFAULTS = {
    "job_id": "j1",
    "person_name": "p1",
    "acct_num": "a1",
    "card_company": "Examplecard",
    "card_number": "c1",
    "txn_datetime": "2025-01-01 12:00:00",
    "merch_name": "m1",
    "merch_cat": "Grocery",
    "txn_amount": "10.00",
    "currency": "INR",
    "pay_meth": "UPI",
    "city": "X",
    "txn_type": "Purchase",
    "bill_cyc": "January",
    "txn_status": "Approved",
}

_STRING_FIELD_SPEC = {"datatype": "STRING", "max_length": 20}
_FIELD_SPEC_OVERRIDES = {
    "txn_datetime": {**_STRING_FIELD_SPEC, "date_format": TIME_FORMAT},
    "txn_amount": {"datatype": "DECIMAL", "num_precision": 12, "num_scale": 2},
}
FIELD_SPECS = [
    {
        "field_name": name,
        "field_pos": position,
        **_FIELD_SPEC_OVERRIDES.get(name, _STRING_FIELD_SPEC),
    }
    for position, name in enumerate(TRANSACTION_COLUMNS, start=1)
]


def make_txn(**overrides) -> dict:
    """Build a raw transaction from the default values and ``overrides``."""
    return {**_TXN_DEFAULTS, **overrides}


def make_declined_txn(timestamp: str, **overrides) -> dict:
    return make_txn(txn_status="Declined", txn_datetime=timestamp, **overrides)


def add_seconds(timestamp: str, seconds: int) -> str:
    return str(datetime.fromisoformat(timestamp) + timedelta(seconds=seconds))


def make_csv_line(columns: Iterable[str] = TRANSACTION_COLUMNS, **overrides) -> str:
    """Format a transaction as a CSV line. Values are written verbatim, including any quotes."""
    return ",".join(make_txn(**overrides)[name] or "" for name in columns)


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(n, _ARROW_TYPES[t]) for n, t in fields])
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of a dataset table."""
    return spark.createDataFrame(make_arrow_table(rows, TABLES.get(schema, schema)))


def make_raw_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, "card_txns")


def make_typed_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return cast_transaction_types(make_raw_df(spark, rows))


def make_landing_lines(files: Mapping[str, Iterable[str]]) -> list[tuple]:
    """Build ``landing_lines`` rows from a mapping of file paths to lines."""
    return [
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_files(root: str | Path, files: Mapping[str, Iterable[str]]) -> None:
    for name, lines in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), "utf-8")


def write_dataset(output_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all dataset tables as Parquet. Omitted tables are empty, except ``field_specs``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    tables = {"field_specs": FIELD_SPECS, **tables}
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def load(data_dir: str, table: str) -> list[dict]:
    """Read a dataset table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def data_files(root: str) -> dict[str, int]:
    """Map data files under ``root`` to modification times, to detect which ones a job wrote."""
    return {str(path): path.stat().st_mtime_ns for path in Path(root).rglob("part-*")}


def count_table_scans(table: str, plans: Iterable[str]) -> int:
    """Count the scans of a dataset table across the given physical plans."""
    return sum(
        len(re.findall(rf"Location: .*/{table}\.parquet", plan)) for plan in plans
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")
