from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from swipelake.sources import files
from swipelake.sources.receipts import load_once, readmit_units, withdraw_units
from swipelake.sources.versioned import ConcurrentCommitError, VersionedTable, publish
from tests.builders import make_df, get_physical_plan
from tests.comparison import assert_same_rows

SCHEMA = "key string, part string, value int"


def test_old_versions_are_readable_and_uncommitted_writes_are_hidden(spark, root):
    for value in range(1, 8):
        table = publish(make_df(spark, [("k", "a", value)], SCHEMA), root)
    table.overwrite(make_df(spark, [("k", "a", 99)], SCHEMA))

    assert VersionedTable.open(spark, root).version == 7
    assert_same_rows(VersionedTable.open(spark, root).read(), [("k", "a", 7)])
    assert_same_rows(
        VersionedTable.open(spark, root, version=2).read(), [("k", "a", 2)]
    )


def test_failed_write_leaves_table_unchanged(spark, root):
    table = publish(spark.range(3), root)
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, 0).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(PySparkException):
        table.append(failing_df.toDF("id")).commit()
    assert_same_rows(VersionedTable.open(spark, root).read(), [(0,), (1,), (2,)])


def test_reading_missing_table_raises(spark, root):
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, root).read()


def test_conflicting_commit_is_rejected(spark, root):
    table = publish(spark.range(1), root)
    table.append(spark.range(1, 2)).commit()
    with pytest.raises(ConcurrentCommitError):
        table.append(spark.range(2, 3)).commit()
    assert_same_rows(VersionedTable.open(spark, root).read(), [(0,), (1,)])


def test_exactly_one_concurrent_publish_succeeds(spark, root):
    with ThreadPoolExecutor(8) as pool:
        for trial in range(10):
            futures = [
                pool.submit(
                    files.publish_text, spark, f"{root}/{trial}", "note", str(writer_id)
                )
                for writer_id in range(8)
            ]
            assert sum(future.result() for future in futures) == 1


def test_upsert_rewrites_only_affected_partitions(spark, root):
    existing_rows = [
        ("k1", "a/b", 1),
        (None, None, 2),
        ("k3", None, 3),
        ("k4", "007", 4),
    ]
    table = publish(make_df(spark, existing_rows, SCHEMA), root, partition_by="part")
    changes = [("k1", "a/b", 10), (None, None, 20), ("k5", "new", 50)]
    merged = table.upsert(make_df(spark, changes, SCHEMA), ["key"]).commit()

    assert_same_rows(merged.read(), changes + existing_rows[2:])
    assert merged.folders["007"] == table.folders["007"]
    assert_same_rows(merged.read([None]), [changes[1], existing_rows[2]])
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(
        merged.read().filter("part = 'new'")
    )


def test_appending_new_columns_evolves_schema(spark, root):
    table = publish(make_df(spark, [("k1",)], "key string"), root)
    table = table.append(
        make_df(spark, [("web", "k2")], "channel string, key string")
    ).commit()
    assert_same_rows(
        VersionedTable.open(spark, root).read(), [("k1", None), ("k2", "web")]
    )


def test_load_is_idempotent_until_units_are_rolled_back_and_reenabled(spark, root):
    first_batch = [("k1", "a", 1)] * 2
    second_batch = [("k2", "a", 2), ("k2", "b", 3)]
    combined_df = make_df(spark, first_batch + second_batch, SCHEMA)
    table = load_once(
        VersionedTable.open(spark, root, "part"),
        make_df(spark, first_batch, SCHEMA),
        "key",
    )
    table = load_once(table, combined_df, "key")
    assert_same_rows(table.read(), first_batch + second_batch)
    assert load_once(table, combined_df, "key").version == table.version

    excluded_df = make_df(spark, [("k2",)], "key string")
    table = readmit_units(
        withdraw_units(table, excluded_df), still_unwanted=excluded_df
    )
    assert_same_rows(load_once(table, combined_df, "key").read(), first_batch)
    table = readmit_units(table, still_unwanted=excluded_df.limit(0))
    assert_same_rows(
        load_once(table, combined_df, "key").read(), first_batch + second_batch
    )


def test_compaction_skips_large_folder(spark, root):
    table = VersionedTable.open(spark, root).append(spark.range(0, 50_000, 1, 1))
    ((original_folder,),) = table.folders.values()
    for _ in range(3):
        table = table.append(spark.range(0, 1, 1, 1))
    compacted = table.compacted(most_folders=2)
    ((large_folder, _),) = compacted.folders.values()
    assert (
        large_folder == original_folder and compacted.since(table).read().count() == 3
    )


def test_file_resizing_skips_well_sized_partitions(spark, root):
    sizes = {"scattered": [3] * 7, "long": [25], "tidy": [10, 4], None: [1, 1, 1]}
    table = VersionedTable.open(spark, root, "part")
    rows = []
    for part, row_counts in sizes.items():
        partition_rows = [("k", part, value) for value in range(sum(row_counts))]
        table = table.append(
            make_df(spark, partition_rows, SCHEMA), rows_per_file=row_counts[0]
        )
        rows = rows + partition_rows
    resized = table.in_full_files(10)

    assert_same_rows(resized.read(), rows)
    sizes = resized.file_sizes().groupBy("partition").agg(F.count("*"), F.max("rows"))
    assert_same_rows(sizes.drop("partition"), [(3, 10), (3, 10), (2, 10), (1, 3)])
    assert (
        resized.folders["tidy"] == table.folders["tidy"]
        and resized.in_full_files(10) is resized
    )


def test_file_resizing_writes_one_file_per_task(spark, root):
    rows = [("k", part, value) for part in ("a", None) for value in range(25)]
    table = VersionedTable.open(spark, root, "part").append(
        make_df(spark, rows, SCHEMA)
    )
    resized = table.in_full_files(4)
    assert_same_rows(resized.read(), rows)
    task_ids = [
        row.file.rpartition("/part-")[2][:5] for row in resized.file_sizes().collect()
    ]
    assert len(set(task_ids)) == len(task_ids) == 14


def test_compaction_rewrites_only_fragmented_partitions(spark, root):
    rows = [("k", part, value) for value, part in enumerate("abaa")]
    table = VersionedTable.open(spark, root, "part")
    for row in rows:
        table = table.append(make_df(spark, [row], SCHEMA))
    compacted = table.compacted(most_folders=2)

    assert_same_rows(compacted.read(), rows)
    assert (
        len(compacted.folders["a"]) == 1
        and compacted.folders["b"] == table.folders["b"]
    )
    assert compacted.compacted(most_folders=2) is compacted
