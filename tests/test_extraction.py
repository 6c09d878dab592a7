import json
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from swipelake.ledger.store import JobLedger
from swipelake.plans import extraction, queries
from swipelake.sources import generator
from swipelake.sources.dataset import read_table, cast_transaction_types
from swipelake.sources.job_folders import read_job
from swipelake.sources.lookups import read_lookup_tables
from swipelake.sources.schema import (
    FieldSpec,
    specs_from_json,
    specs_from_table,
    struct_type,
)
from tests.builders import load, write_files
from tests.comparison import assert_same_rows, collect_rows

FIELDS = [
    {"field_name": "txn_amount", "datatype": "DECIMAL", "precision": 9, "scale": 3},
    {
        "field_name": "person_name",
        "datatype": "STRING",
        "maxLength": 50,
        "dateFormat": None,
    },
    {"field_name": "txn_datetime", "datatype": "TIMESTAMP"},
    {"field_name": "points", "datatype": "INTEGER"},
    {"field_name": "currency", "datatype": "decimal"},
]


@pytest.fixture
def schema_file(tmp_path) -> str:
    write_files(tmp_path, {"schema.json": [json.dumps(FIELDS)]})
    return str(tmp_path / "schema.json")


def test_declared_types_map_to_spark_types(spark, schema_file):
    assert struct_type(specs_from_json(spark, schema_file)).simpleString() == (
        "struct<txn_amount:decimal(9,3),person_name:string,txn_datetime:timestamp,points:int,"
        "currency:string>"
    )
    with pytest.raises(ValueError, match="currency"):
        specs_from_json(spark, schema_file, strict=True)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_sampled_frequencies_match_weights(spark, request, data):
    data_dir = request.getfixturevalue(data)
    row_count = 60_000
    frequencies = collect_rows(queries.extraction_job(spark, data_dir, row_count))
    totals = Counter()
    for field, _, expected, count in frequencies:
        totals[field] += count
        assert abs(count - expected) <= 5 * math.sqrt(expected) + 5
    assert list(totals.values()) == [row_count] * 10

    stripped = (row["line_text"].strip() for row in load(data_dir, "company_lines"))
    line_counts = Counter(filter(None, stripped))
    assert_same_rows(
        [row[1:3] for row in frequencies if row[0] == "card_company"],
        [
            (value, row_count * count / line_counts.total())
            for value, count in line_counts.items()
        ],
    )


def test_generated_rows_are_deterministic_per_seed(
    spark, sample_data, request, monkeypatch
):
    specs = specs_from_table(read_table(spark, sample_data, "field_specs"))
    lookups_df = read_lookup_tables(spark, sample_data)
    baseline_df = generator.generate_transactions(
        lookups_df, specs, 5000, seed=1, year=2024
    )
    other_seed_df = generator.generate_transactions(
        lookups_df, specs, 5000, seed=2, year=2024
    )
    assert baseline_df.intersect(other_seed_df).isEmpty()

    min_max_exprs = (
        agg(name) for name in ("txn_amount", "txn_datetime") for agg in (F.min, F.max)
    )
    ((min_amount, max_amount, min_time, max_time),) = collect_rows(
        baseline_df.agg(*min_max_exprs)
    )
    assert 0 <= min_amount < 200 and 99_800 < max_amount < 100_000
    assert min_time.startswith("2024-01-01 ") and max_time.startswith("2024-12-31 ")

    request.getfixturevalue("nothing_fits_broadcast")
    monkeypatch.setattr(generator, "ROWS_PER_FILE", 300)
    rerun_df = generator.generate_transactions(
        lookups_df.repartition(5), specs, 5000, seed=1, year=2024
    )
    assert_same_rows(rerun_df, baseline_df)


def test_job_is_marked_extracted_only_after_write_completes(
    spark, tmp_path, schema_file, monkeypatch
):
    write_files(tmp_path, {"persons.txt": [" ann\t", "", "bob\r"]})
    ledger = JobLedger(spark, str(tmp_path / "ledger"))
    states = []
    original_write_job = extraction.write_job

    def spy_write_job(*args):
        original_write_job(*args)
        states.extend(collect_rows(ledger.jobs().select("status", "raw_path")))

    monkeypatch.setattr(extraction, "write_job", spy_write_job)
    lookup_paths = {"person": str(tmp_path / "persons.txt")}
    delivery = extraction.extract(
        ledger, str(tmp_path / "raw"), schema_file, lookup_paths, row_count=200
    )

    assert Path(delivery.raw_path).name == f"job_id={delivery.job_id}"
    assert states == [("CREATED", delivery.raw_path)]
    assert_same_rows(
        ledger.jobs().select("job_id", "status"), [(delivery.job_id, "EXTRACTED")]
    )
    written_df = cast_transaction_types(
        read_job(spark, delivery.raw_path, [f["field_name"] for f in FIELDS])
    )
    assert written_df.dropna(subset=["txn_amount", "txn_datetime"]).count() == 200
    assert_same_rows(
        written_df.select("person_name", "points", "currency").distinct(),
        [("ann", None, "INR"), ("bob", None, "INR")],
    )


def test_failed_extraction_records_error_message(spark, empty_data, root):
    ledger = JobLedger(spark, f"{root}/ledger")
    lookups_df = read_lookup_tables(spark, empty_data)
    with pytest.raises(ValueError):
        extraction.extract(
            ledger, f"{root}/raw", [FieldSpec("card_number")], lookups_df
        )
    (job,) = ledger.jobs().collect()
    assert job.status == "FAILED" and "card_number has no values" in job.error_message
