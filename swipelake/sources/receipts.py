"""Exactly-once loading of jobs or files into a table, and removal of loaded data.

A table's receipts record the units (jobs or files) it has loaded. They are committed atomically
with the data, so repeating or restarting a load is idempotent.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from swipelake.operators.joins import Lookup
from swipelake.session import run_concurrently
from swipelake.sources.literals import no_rows
from swipelake.sources.versioned import VersionedTable


def load_once(
    table: VersionedTable,
    rows: DataFrame,
    unit: str,
    load: Callable[[VersionedTable, DataFrame], VersionedTable] = VersionedTable.append,
    offered: DataFrame | None = None,
) -> VersionedTable:
    """Apply ``load`` to the rows whose ``unit`` column value has no receipt yet, then commit.

    ``offered`` can supply the incoming units when that is cheaper than deriving them from ``rows``.
    Small directories left by earlier loads are compacted in the same commit.
    """
    receipts = (rows if offered is None else offered).select(unit).distinct()
    if "receipts" in table.notes:
        loaded_units_df = read_receipts(table, unit)
        new_units = Lookup(receipts.join(loaded_units_df, unit, "left_anti"), [unit])
        if new_units.row_count == 0:
            return table
        rows = new_units.select_from(rows)
        receipts = loaded_units_df.unionByName(new_units.rows).hint("rebalance")
    writes = [
        partial(load, table.compacted(), rows),
        partial(_write_receipts, table, receipts),
    ]
    updated_table, receipts_path = run_concurrently(table.spark, writes)
    return updated_table.commit(receipts=receipts_path)


def stage_unit_removal(table: VersionedTable, units_df: DataFrame) -> VersionedTable:
    """Remove the rows and receipts of the single-column ``units_df`` without committing."""
    (unit,) = units_df.columns
    delete_keys = Lookup(units_df.distinct(), [unit])
    receipts = delete_keys.join(read_receipts(table, unit), "left_anti")
    return table.without(delete_keys).noting(receipts=_write_receipts(table, receipts))


def withdraw_units(table: VersionedTable, units_df: DataFrame) -> VersionedTable:
    """Delete the rows of ``units_df`` (one column) and block reloads until ``readmit_units``.

    Only directories with matching rows are rewritten. If no rows match, nothing is committed.
    """
    (unit,) = units_df.columns
    delete_keys = Lookup(units_df.distinct(), [unit]).narrowed_to(table.read())
    updated_table = table.without(delete_keys)
    if updated_table is table:
        return table
    deleted_units_df = delete_keys.join(read_receipts(table, unit), "left_semi")
    withdrawn_df = deleted_units_df.union(
        read_receipts(table, unit, "withdrawn")
    ).distinct()
    return updated_table.commit(withdrawn=_write_receipts(table, withdrawn_df))


def readmit_units(table: VersionedTable, still_unwanted: DataFrame) -> VersionedTable:
    """Allow withdrawn units to be reloaded, except those in ``still_unwanted``."""
    (unit,) = still_unwanted.columns
    withdrawn_df = read_receipts(table, unit, "withdrawn")
    if (readmitted_df := withdrawn_df.subtract(still_unwanted)).isEmpty():
        return table
    return table.commit(
        receipts=_write_receipts(
            table, read_receipts(table, unit).subtract(readmitted_df)
        ),
        withdrawn=_write_receipts(table, withdrawn_df.subtract(readmitted_df)),
    )


def read_receipts(
    table: VersionedTable, unit: str, kind: str = "receipts"
) -> DataFrame:
    """Return the table's loaded units, or their ``"withdrawn"`` subset, as a single column."""
    if kind not in table.notes:
        return no_rows(table.spark, f"{unit} string")
    return table.spark.read.schema(f"{unit} string").parquet(
        f"{table.root}/{table.notes[kind]}"
    )


def _write_receipts(table: VersionedTable, receipts: DataFrame) -> str:
    folder = f"receipts/{uuid.uuid4().hex}"
    receipts.write.parquet(f"{table.root}/{folder}")
    return folder
