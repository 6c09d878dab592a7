from pathlib import Path

import pytest
from pyspark.sql import functions as F

from swipelake.domain import TRANSACTION_COLUMNS
from swipelake.plans import ingestion, queries
from swipelake.plans.ingestion import ingest_folders, ingest_lines
from swipelake.sources import job_folders, landing
from swipelake.sources.dataset import read_table, cast_transaction_types
from swipelake.sources.lines import read_lines, read_numbered_lines
from tests import awkward, brute_force
from tests.builders import (
    HEADER,
    make_csv_line,
    data_files,
    make_df,
    make_landing_lines,
    make_raw_df,
    make_txn,
    write_files,
)
from tests.comparison import assert_same_rows, collect_rows


def test_job_folders_round_trip_is_lossless(spark, root):
    texts = [
        *filter(None, awkward.NAMES),
        None,
        " padded ",
        "a\r\nb",
        '\\"',
        "#note",
        "\0",
    ]
    rows = [
        make_txn(job_id=job_id, person_name=text, txn_status=text)
        for job_id in awkward.JOB_IDS
        for text in texts
    ]
    raw_df = make_raw_df(
        spark,
        [*rows, make_txn(job_id=""), make_txn(**dict.fromkeys(TRANSACTION_COLUMNS))],
    )
    job_folders.write_jobs(raw_df, root)
    write_files(
        root, {"stray.csv": ["left here by hand"], "job_id=7260/notes.txt": ["no data"]}
    )
    assert_same_rows(job_folders.read_jobs(spark, root), raw_df)
    tables = ingest_folders(spark, root, f"{root}-typed")
    assert_same_rows(
        tables.transactions.read().drop("file_path"), cast_transaction_types(raw_df)
    )


def test_overwrite_preserves_other_jobs_and_limits_rows_per_file(spark, root):
    job_folders.write_jobs(
        make_raw_df(spark, [make_txn(job_id="keep"), make_txn(job_id="redo")]), root
    )
    other_job_files = data_files(f"{root}/job_id=keep")
    replacement_df = make_raw_df(spark, [make_txn(job_id="redo", city="Y")] * 5)
    job_folders.write_jobs(replacement_df, root, rows_per_file=2)

    assert data_files(f"{root}/job_id=keep") == other_job_files
    texts = [Path(name).read_text() for name in data_files(f"{root}/job_id=redo")]
    assert sorted(len(text.splitlines()) for text in texts) == [2, 3, 3]
    cities_df = job_folders.read_jobs(spark, root).select("job_id", "city")
    assert_same_rows(cities_df, [("keep", "X"), *[("redo", "Y")] * 5])


@pytest.mark.parametrize(
    "job, is_shuffled", [("id div 300000", False), ("id % 20", True)]
)
def test_large_write_shuffles_only_when_jobs_are_interleaved(
    spark, root, plans, job, is_shuffled
):
    df = spark.range(0, 1_100_000, 1, 16).selectExpr(
        f"string({job}) AS job_id", "'X' AS city"
    )
    job_folders.write_jobs(df, root)
    assert ("Exchange" in plans[-1]) == is_shuffled
    written_df = job_folders.read_jobs(spark, root, ["city"])
    assert_same_rows(
        written_df.groupBy(df.columns).count(), df.groupBy(df.columns).count()
    )


def test_overwrite_archives_old_files_and_failed_write_is_cleaned_up(spark, root):
    job_folders.write_jobs(make_raw_df(spark, [make_txn(city="First")]), root)
    job_folders.write_job(
        make_raw_df(spark, [make_txn(city="Second")]).drop("job_id"), root, "j1"
    )
    (superseded_file,) = data_files(f"{root}/_superseded")
    assert "First" in Path(superseded_file).read_text()

    files_before = data_files(root)
    failing_df = (
        make_raw_df(spark, [make_txn()])
        .repartition(2)
        .withColumn("city", F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        job_folders.write_jobs(
            failing_df.withColumn("city", F.col("city").cast("string")), root
        )
    assert data_files(root) == files_before and not list(
        Path(root, "_drafts").iterdir()
    )
    assert_same_rows(spark.read.csv(root, header=True).select("city"), [("Second",)])


def test_read_jobs_fails_on_header_mismatch(spark, root):
    write_files(
        root,
        {
            "job_id=j1/part.csv": [
                HEADER.replace("person_name", "holder"),
                make_csv_line(),
            ]
        },
    )
    with pytest.raises(Exception, match="(?s)FAILED_READ_FILE|does not conform"):
        job_folders.read_jobs(spark, root).collect()


def test_lines_are_numbered_across_splits(spark, root):
    files = {
        "big a+b.txt": [f"line {number}" for number in range(3000)],
        "small.txt": ["", "x"],
    }
    write_files(root, files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines_df = read_numbered_lines(spark, [root])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    file_name = F.substring_index("file_path", "/", -1)
    result_df = lines_df.select(file_name, "line_no", "line_text")
    assert_same_rows(result_df, make_landing_lines(files))


def test_csv_ingest(spark, any_data):
    expected = [
        (job_id, *record.values())
        for _, job_id, header, body in brute_force.data_files(any_data)
        if tuple(header) == TRANSACTION_COLUMNS
        for record in brute_force.records(header, body)
    ]
    assert_same_rows(queries.csv_ingest(spark, any_data), expected)


def is_valid_header(header: list[str]) -> bool:
    return set(landing.REQUIRED_COLUMNS) <= set(header) and len(set(header)) == len(
        header
    )


def test_schema_evolution_load(spark, any_data):
    loaded_df = queries.schema_evolution_load(spark, any_data)
    expected = [
        (path, job_id, *map(record.get, loaded_df.columns[2:]))
        for path, job_id, header, body in brute_force.data_files(any_data)
        if is_valid_header(header)
        for record in brute_force.records(header, body)
    ]
    assert_same_rows(loaded_df, expected)


@pytest.mark.parametrize("match_by_name", [False, True])
def test_every_record_is_loaded_or_quarantined(
    spark, awkward_data, root, match_by_name
):
    expected, line_count = [], 0
    for path, job_id, header, body in brute_force.data_files(awkward_data):
        line_count += len(body)
        is_accepted = (
            is_valid_header(header)
            if match_by_name
            else tuple(header) == TRANSACTION_COLUMNS
        )
        expected += [
            (
                path,
                job_id,
                line_no,
                text,
                "wrong_field_count" if is_accepted else "bad_header",
            )
            for line_no, text in body.items()
            if not is_accepted or len(brute_force.fields(text)) != len(header)
        ]
    tables = ingest_lines(
        read_table(spark, awkward_data, "landing_lines"), root, match_by_name
    )
    assert_same_rows(tables.quarantine.read().filter("line_no > 1"), expected)
    assert tables.transactions.read().count() == line_count - len(expected)


def test_undeclared_columns_are_preserved(spark, root):
    required = list(landing.REQUIRED_COLUMNS)
    files = {
        "/job_id=1/a.csv": [
            ",".join(["channel", *required]),
            f"web,{make_csv_line(required)}",
        ],
        "/job_id=2/b.csv": [
            ",".join(["City", "job_id", *required]),
            f"Y,own,{make_csv_line(required)}",
        ],
    }
    for path, lines in files.items():
        tables = ingest_lines(
            make_df(spark, make_landing_lines({path: lines}), "landing_lines"),
            root,
            True,
        )
    stored_df = tables.transactions.read().select(
        "job_id", "city", "channel", "other_columns"
    )
    assert collect_rows(stored_df.orderBy("job_id")) == [
        ("1", None, "web", []),
        ("2", None, None, [("City", "Y"), ("job_id", "own")]),
    ]


def test_schema_evolution_adds_any_number_of_columns(spark, root):
    extra_columns = [
        "Channel2",
        "promo code",
        "a.b`c",
        "width",
        *(f"extra_{n}" for n in range(146)),
    ]
    header = ",".join([*landing.REQUIRED_COLUMNS, *extra_columns])
    record = ",".join([make_csv_line(landing.REQUIRED_COLUMNS), *extra_columns])
    for path in ("/job_id=1/a.csv", "/job_id=2/a.csv"):
        lines_df = make_df(
            spark, make_landing_lines({path: [header, record]}), "landing_lines"
        )
        stored_rows = (
            ingest_lines(lines_df, root, match_by_name=True)
            .transactions.read()
            .collect()
        )
    assert [[row[name] for name in extra_columns] for row in stored_rows] == [
        extra_columns
    ] * 2
    assert not any(row.other_columns for row in stored_rows)


def test_quarantines_truncated_lines_and_preserves_multiline_records(
    spark, tmp_path, root, plans
):
    truncated = 'p9,"cut in the mi'
    valid = make_csv_line(merch_name='"a, b"')
    multiline = make_csv_line(person_name='"two\r\n\nlines"', txn_status='"ends\n"')
    lines = [
        HEADER + "\r",
        truncated,
        valid + "\r",
        truncated,
        truncated,
        multiline,
        multiline,
        *[valid] * 100,
        HEADER,
        truncated,
    ]
    write_files(tmp_path, {"job_id=1/a.csv": lines})
    tables = ingest_folders(spark, str(tmp_path), root)

    assert_same_rows(
        tables.transactions.read().groupBy("person_name", "txn_status").count(),
        [
            ("p1", "Approved", 101),
            ("two\r\n\nlines", "ends\n", 2),
            ("person_name", "txn_status", 1),
        ],
    )
    rejected_df = tables.quarantine.read().select("line_no", "line_text")
    assert_same_rows(rejected_df, [(line_no, truncated) for line_no in (2, 4, 5, 115)])
    assert sum("Scan text" in plan for plan in plans) == 2


def test_record_can_contain_any_number_of_quoted_newlines(spark, tmp_path, root):
    # The long name and the malformed file are synthetic test data.
    name = "line\n" * 12_000 + "end"
    record = make_csv_line(person_name=f'"{name}"')
    malformed_lines = ["odd", 'a,"b', "c", 'd",e']
    write_files(
        tmp_path,
        {"job_id=1/a.csv": [HEADER, record], "job_id=2/a.csv": malformed_lines},
    )
    tables = ingest_folders(spark, str(tmp_path), root)

    assert collect_rows(tables.transactions.read().select("person_name")) == [(name,)]
    rejected_df = tables.quarantine.read().select("line_text", "reason")
    assert_same_rows(rejected_df, [(line, "bad_header") for line in malformed_lines])


def test_merged_multiline_records_do_not_overlap(spark):
    # Synthetic input: the second and third lines could each close or open a quoted field.
    texts = ['"a', '"', '"', 'b"']
    rows = [("f", line_no, text, 1) for line_no, text in enumerate(texts, start=2)]
    lines_df = spark.createDataFrame(
        rows, ["file_path", "line_no", "line_text", "width"]
    )
    merged_df = landing._merge_multiline_records(lines_df).select(
        "line_no", "line_text"
    )
    assert_same_rows(merged_df, [(2, '"a\n"'), (4, '"\nb"')])


def test_rerun_ingests_only_new_files(spark, tmp_path, root):
    raw_dir = str(tmp_path / "raw")
    write_files(
        raw_dir,
        {"job_id=01234/a.csv": [HEADER, make_csv_line(), make_csv_line(), "cut,short"]},
    )
    ingest_folders(spark, raw_dir, root)
    write_files(
        raw_dir,
        {
            "job_id=12e45/a.csv": [HEADER, make_csv_line()],
            "job_id=12e45/b.csv": ["odd"],
        },
    )
    tables = ingest_folders(spark, raw_dir, root)
    rerun_tables = ingest_folders(spark, raw_dir, root)

    assert [table.version for table in rerun_tables] == [
        table.version for table in tables
    ]
    assert_same_rows(
        rerun_tables.transactions.read().select("job_id"),
        zip(["01234", "01234", "12e45"]),
    )
    assert_same_rows(
        rerun_tables.quarantine.read().select("line_text", "reason"),
        [("cut,short", "wrong_field_count"), ("odd", "bad_header")],
    )


def test_each_file_is_read_in_exactly_one_batch(spark, tmp_path, root, monkeypatch):
    raw_dir, batches = str(tmp_path / "raw"), []

    def spy_read_lines(spark, paths):
        batches.append([Path(path).name for path in paths])
        return read_lines(spark, paths)

    assert ingest_folders(spark, raw_dir, root).transactions.read().isEmpty()
    monkeypatch.setattr(ingestion, "read_lines", spy_read_lines)
    names = ["a1.csv", "a[1] {50%}.csv", "a*.csv"]
    write_files(
        raw_dir,
        {f"job_id={name}/{name}": [HEADER, make_csv_line(city=name)] for name in names},
    )
    for _ in range(2):
        tables = ingest_folders(spark, raw_dir, root, jobs_per_wave=2)

    assert [len(batch) for batch in batches] == [2, 1] and sorted(
        sum(batches, [])
    ) == sorted(names)
    assert_same_rows(tables.transactions.read().select("city"), zip(names))
