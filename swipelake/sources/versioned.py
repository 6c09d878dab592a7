"""Versioned Parquet tables with atomic commits.

Each write goes to its own directory, and a small commit file lists the directories that make up a
version::

    <root>/data/_write=<id>/[<partition column>=<value>/]part-*.parquet
    <root>/commits/<version>/commit.json

Readers never see partial writes from a failed job, and earlier versions stay readable. If two
writers start from the same version, only one can commit. Files are never deleted.
"""

from __future__ import annotations

import json
import random
import time
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import wraps
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipelake.operators.joins import Lookup, join_lookup, join_null_safe
from swipelake.session import checkpoint, checkpoint_and_measure
from swipelake.sources import files
from swipelake.sources.literals import create_literal_df, no_rows

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_FILE = "commit.json"
_MAX_ATTEMPTS = 20
_MAX_FOLDERS_PER_PARTITION = 32
_FILE_METADATA_SCHEMA = StructType().add("file_path", "string").add("row_index", "long")


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer has committed since this writer opened the table."""


def retrying(change):
    """Decorate a function that opens and commits a table so it retries on commit conflicts."""

    @wraps(change)
    def wrapper(*args, **kwargs):
        for attempt in range(1, _MAX_ATTEMPTS):
            try:
                return change(*args, **kwargs)
            except ConcurrentCommitError:
                time.sleep(random.uniform(0, 0.2 * attempt))
        return change(*args, **kwargs)

    return wrapper


@dataclass(frozen=True)
class VersionedTable:
    """An immutable snapshot of a table.

    Write methods persist data and return a new snapshot, which can be read and validated.
    It becomes visible to other readers only after ``commit``.
    """

    spark: SparkSession
    root: str
    partition_by: str | None = None
    schema: StructType | None = None
    version: int = 0
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        partition_by: str | None = None,
        schema: StructType | str | None = None,
        version: int | None = None,
    ) -> VersionedTable:
        """Open the latest or given version. ``partition_by`` and ``schema`` apply to new tables."""
        if version is None:
            version = _find_latest_version(spark, root)
        if version == 0:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            return cls(spark, root, partition_by, schema)
        commit_file = f"{_commit_folder(root, version)}/{_COMMIT_FILE}"
        record = json.loads(files.read_text(spark, commit_file))
        schema = StructType.fromJson(record["schema"])
        return cls(
            spark,
            root,
            record["partition_by"],
            schema,
            version,
            record["folders"],
            record["notes"],
        )

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the table, optionally pruning to ``partitions`` without listing the others."""
        return self._scan(partitions).drop("_write")

    def since(self, base: VersionedTable) -> VersionedTable:
        """Return a view for reading only the data written after the ``base`` snapshot."""
        folders = {
            name: [path for path in paths if path not in base.folders.get(name, ())]
            for name, paths in self.folders.items()
        }
        return replace(self, folders=folders)

    def append(
        self, rows: DataFrame, rebalance: bool = True, rows_per_file: int = 0
    ) -> VersionedTable:
        """Append rows with schema evolution. New columns read as null in existing rows.

        Rebalancing gives small partitions one file each and spreads large ones over many tasks.
        Input that is already clustered by partition can skip that shuffle.
        """
        # Starting from the table's own session keeps adaptive execution enabled in streaming sinks.
        empty_df = no_rows(self.spark, self.schema or rows.schema)
        rows = empty_df.unionByName(rows, allowMissingColumns=True)
        if rebalance and self.partition_by:
            rows = rows.hint("rebalance", self.partition_by)
        folders = dict(self.folders)
        for name, path in self._write(rows, rows_per_file).items():
            folders[name] = [*folders.get(name, ()), path]
        return replace(self, schema=rows.schema, folders=folders)

    def overwrite(self, rows: DataFrame) -> VersionedTable:
        """Replace all rows."""
        return replace(self, schema=None, folders={}).append(rows)

    def replace_partitions(
        self, partitions: Collection[Any], rows: DataFrame
    ) -> VersionedTable:
        """Overwrite ``partitions`` with ``rows``. Those that receive no rows are left empty."""
        dropped = _partition_names(partitions)
        retained = {
            name: paths for name, paths in self.folders.items() if name not in dropped
        }
        return replace(self, folders=retained).append(rows)

    def without(self, delete_keys: Lookup) -> VersionedTable:
        """Delete rows whose key is in ``delete_keys``, or return ``self`` if none match.

        Only directories with matching rows are rewritten, not their entire partitions.
        """
        matched_df = delete_keys.select_from(self._scan()).select(
            self._partition_name(), "_write"
        )
        # Safe to collect: bounded by the number of directories in the commit file.
        affected = set(map(tuple, matched_df.distinct().collect()))
        if not affected:
            return self
        folders = {
            name: [
                path for path in paths if (name, _parse_write_id(path)) not in affected
            ]
            for name, paths in self.folders.items()
        }
        base = replace(
            self, folders={name: paths for name, paths in folders.items() if paths}
        )
        return base.append(
            delete_keys.join(self.since(base).read(), "left_anti"), rebalance=False
        )

    def compacted(
        self,
        most_folders: int = _MAX_FOLDERS_PER_PARTITION,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> VersionedTable:
        """Compact small directories in partitions fragmented by repeated appends.

        A directory larger than all smaller ones combined is skipped, so each row is rewritten a
        logarithmic number of times. Changelog tables can ``combine`` rows during compaction.
        """
        retained = {
            name: (
                self._large_folders(paths, most_folders)
                if len(paths) > most_folders
                else paths
            )
            for name, paths in self.folders.items()
        }
        if retained == self.folders:
            return self
        base = replace(
            self, folders={name: paths for name, paths in retained.items() if paths}
        )
        return base.append(combine(self.since(base).read().hint("rebalance")))

    def file_sizes(self) -> DataFrame:
        """Return ``partition`` (string), ``file`` and ``rows`` (count) for each non-empty file."""
        scan_df = self._scan(None, F.col("_metadata.file_path").alias("_file"))
        sizes_df = scan_df.groupBy(self._partition_name(), "_file").count()
        return sizes_df.toDF("partition", "file", "rows")

    def in_full_files(self, rows_per_file: int) -> VersionedTable:
        """Rewrite partitions that have an oversized file or more than twice the files they need.

        Rows are numbered across the files of their partition and split into equal slices, so even a
        very large partition is written in parallel to the minimum number of files. Each task
        handles one slice, so its memory use does not grow with the table.
        """
        sizes_df = checkpoint(self.file_sizes())
        min_files = F.ceil(F.sum("rows") / rows_per_file)
        needs_rewrite = (F.count("*") > 2 * min_files) | (F.max("rows") > rows_per_file)
        plan_df = sizes_df.groupBy("partition").agg(
            F.when(needs_rewrite, min_files).alias("slices")
        )
        if not (slice_counts := dict(plan_df.dropna().collect())):
            return self
        first_slices = zip(slice_counts, accumulate(slice_counts.values(), initial=0))
        offsets = [
            {"partition": name, "offset": idx * rows_per_file}
            for name, idx in first_slices
        ]
        offsets = create_literal_df(
            self.spark, offsets, "partition string, offset bigint"
        )
        cumulative_rows = F.sum("rows").over(
            Window.partitionBy("partition").orderBy("file")
        )
        start_row = F.col("offset") + cumulative_rows - F.col("rows")
        file_offsets_df = sizes_df.join(offsets, "partition").select(
            "file", start_row, "rows"
        )
        file_offsets_df = file_offsets_df.toDF("_file", "_start", "_rows")
        scan_df = self._scan(
            slice_counts,
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
        slice_id = F.floor((F.col("_start") + F.col("_row")) / rows_per_file).cast(
            "int"
        )
        sliced_df = join_lookup(
            scan_df, file_offsets_df, ["_file"], "inner", load="_rows"
        )
        sliced_df = sliced_df.repartitionById(
            sum(slice_counts.values()), slice_id
        ).select(*_quote_column_names(self.schema))
        retained = {
            name: paths
            for name, paths in self.folders.items()
            if name not in slice_counts
        }
        return replace(self, folders=retained).append(sliced_df, False, rows_per_file)

    def noting(self, **notes: Any) -> VersionedTable:
        """Return a snapshot with added metadata, persisted by the next and all later commits."""
        return replace(self, notes={**self.notes, **notes})

    def merge(
        self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> VersionedTable:
        """Rewrite the partitions affected by ``rows`` as ``combine(existing_df, rows)``.

        ``rows`` is evaluated once, and is appended unchanged if the table is empty.
        """
        if not self.folders:
            return self.append(rows)
        rows, stats = checkpoint_and_measure(
            rows, partitions=F.collect_set(self._partition_name())
        )
        affected = stats["partitions"]
        if not affected:
            return self
        return self.replace_partitions(affected, combine(self.read(affected), rows))

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> VersionedTable:
        """Upsert rows using null-safe key equality. A key must never move between partitions."""

        def apply_upsert(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return join_null_safe(
                existing_df, new_df.select(*keys), keys, "left_anti"
            ).unionByName(new_df)

        return self.merge(rows, apply_upsert)

    def commit(self, **notes: Any) -> VersionedTable:
        """Commit this snapshot as the next version. Later versions inherit its ``notes``."""
        published = replace(self.noting(**notes), version=self.version + 1)
        record = {
            "writer": uuid.uuid4().hex,
            "partition_by": self.partition_by,
            "schema": self.schema.jsonValue(),
            "folders": self.folders,
            "notes": published.notes,
        }
        folder = _commit_folder(self.root, published.version)
        if not files.publish_text(self.spark, folder, _COMMIT_FILE, json.dumps(record)):
            raise ConcurrentCommitError(
                f"Version {published.version} of {self.root} exists already."
            )
        return published

    def _scan(
        self, partitions: Collection[Any] | None = None, *metadata_cols: Column
    ) -> DataFrame:
        """Read rows with their ``_write`` ID and the requested file metadata columns."""
        if self.schema is None:
            raise FileNotFoundError(f"There is no table at {self.root}.")
        names = self.folders if partitions is None else _partition_names(partitions)
        data_dir = f"{self.root}/data"
        paths = [
            f"{data_dir}/{path}"
            for name in names
            for path in self.folders.get(name, ())
        ]
        # Declare the write ID as a string so Spark does not infer some IDs as numbers.
        schema = StructType(list(self.schema)).add("_write", "string")
        if not paths:
            empty_df = no_rows(
                self.spark,
                StructType(list(schema)).add("_metadata", _FILE_METADATA_SCHEMA),
            )
            return empty_df.select(*_quote_column_names(schema), *metadata_cols)
        reader = self.spark.read.schema(schema).option("basePath", data_dir)
        return reader.parquet(*paths).select(
            *_quote_column_names(schema), *metadata_cols
        )

    def _large_folders(self, paths: Sequence[str], most_folders: int) -> list[str]:
        sizes = {
            path: files.get_size_bytes(self.spark, f"{self.root}/data/{path}")
            for path in paths
        }
        large, rest = [], sorted(paths, key=sizes.get)
        while len(large) < most_folders // 2 and sizes[rest[-1]] > sum(
            map(sizes.get, rest[:-1])
        ):
            large.append(rest.pop())
        return large

    def _partition_name(self) -> Column:
        partition = F.col(self.partition_by) if self.partition_by else F.lit(None)
        return F.coalesce(partition.cast("string"), F.lit(_NULL_PARTITION))

    def _write(self, rows: DataFrame, rows_per_file: int) -> dict[str, str]:
        """Write a new data directory and return the path of each partition in it."""
        folder = f"_write={uuid.uuid4().hex}"
        path = f"{self.root}/data/{folder}"
        writer = rows.write.option("maxRecordsPerFile", rows_per_file)
        if self.partition_by is None:
            writer.parquet(path)
            return {_NULL_PARTITION: folder}
        writer.partitionBy(self.partition_by).parquet(path)
        prefix = f"{self.partition_by}="
        return {
            unquote(name.removeprefix(prefix)): f"{folder}/{name}"
            for name in files.list_names(self.spark, path)
            if name.startswith(prefix)
        }


def publish(
    rows: DataFrame, root: str, partition_by: str | None = None
) -> VersionedTable:
    """Overwrite the table at ``root`` with ``rows`` and commit, creating the table if needed."""
    return (
        VersionedTable.open(rows.sparkSession, root, partition_by)
        .overwrite(rows)
        .commit()
    )


def _partition_names(values: Collection[Any]) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in values}


def _quote_column_names(schema: StructType) -> list[str]:
    return ["`{}`".format(name.replace("`", "``")) for name in schema.names]


def _parse_write_id(path: str) -> str:
    return path.partition("/")[0].removeprefix("_write=")


def _commit_folder(root: str, version: int) -> str:
    return f"{root}/commits/{version:010d}"


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Find the latest version by exponential search. Versions have no gaps, so none are listed."""
    version, step = 0, 1
    while step:
        if files.exists(spark, _commit_folder(root, version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version
