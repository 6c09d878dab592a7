"""End-to-end tests that run the CLI commands in sequence, as shown in the README."""

from pathlib import Path

import pytest

from swipelake.catalog import get_all_queries
from swipelake.cli import main
from swipelake.reports.bundle import read_manifest
from swipelake.reports.job_bundles import read_job_manifests
from swipelake.sources.versioned import VersionedTable

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


def test_end_to_end_from_lookup_lists_to_bundles(spark, root, capsys):
    def run_cli(*args: str) -> str:
        assert main(args) == 0
        return capsys.readouterr().out.strip()

    ledger_arg = f"--ledger={root}/ledger"
    raw_arg = f"--raw-root={root}/raw"
    input_args = [
        f"--schema={EXAMPLES_DIR}/schema.json",
        f"--person-list={EXAMPLES_DIR}/persons.txt",
        f"--card-list={EXAMPLES_DIR}/cards.txt",
        f"--company-list={EXAMPLES_DIR}/companies.txt",
        f"--merchant-list={EXAMPLES_DIR}/merchants.txt",
    ]
    delivery_dir = Path(
        run_cli("extract", ledger_arg, raw_arg, *input_args, "--strict", "--rows=500")
    )
    assert delivery_dir.is_dir()
    assert "TRANSFORMED" in run_cli("report", ledger_arg, f"--output={root}/out")
    assert (
        run_cli("report", ledger_arg, raw_arg, f"--output={root}/out")
        == "No job is waiting."
    )
    assert "TRANSFORMED" in run_cli("jobs", ledger_arg)
    csv_dir = run_cli(
        "export",
        f"--bundle={root}/out/bundles/{delivery_dir.name}",
        f"--output={root}/csv",
    )
    assert len(list(Path(csv_dir).glob("*/*.csv"))) == 10
    run_cli("requeue", ledger_arg, f"--job={delivery_dir.name.removeprefix('job_id=')}")
    assert "EXTRACTED" in run_cli("jobs", ledger_arg)
    assert "TRANSFORMED" in run_cli(
        "report", ledger_arg, f"--output={root}/out", "--csv"
    )
    assert len(list(Path(root, "out/sheets").glob("*/*/*/*.csv"))) == 10

    table_path = run_cli("ingest", raw_arg, f"--output={root}/typed")
    assert (
        run_cli("compact", f"--table={table_path}", "--rows-per-file=50") == "Version 2"
    )
    assert (
        run_cli("compact", f"--table={table_path}", "--rows-per-file=50")
        == "Nothing to do."
    )
    bundle_path = run_cli(
        "bundle",
        f"--table={table_path}",
        f"--output={root}/all",
        "--csv",
        "--repair-codes",
    )
    job_manifest_df = read_job_manifests(spark, f"{root}/out/bundles").drop("job_id")
    assert sorted(read_manifest(spark, bundle_path).collect()) == sorted(
        job_manifest_df.collect()
    )

    run_cli("pickup", raw_arg, f"--output={root}/stream")
    streamed_df = VersionedTable.open(spark, f"{root}/stream/transactions").read()
    assert streamed_df.count() == job_manifest_df.first().total_rows == 500

    run_cli("pickup", raw_arg, f"--output={root}/live", "--reports")
    batch_bundle, stream_bundle = (
        f"{root}/{name}/bundles/{delivery_dir.name}" for name in ("out", "live")
    )
    diff_output = run_cli(
        "compare", f"--earlier={batch_bundle}", f"--bundle={stream_bundle}"
    ).replace(" ", "")
    assert diff_output.count("|0|0|0|\n") == 10


def test_lists_and_runs_queries(spark, sample_data, root, capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert (
        all(f"{name}: " in listing for name in get_all_queries())
        and ": None" not in listing
    )

    main(
        [
            "query",
            "card_company_performance",
            f"--data={sample_data}",
            f"--output={root}",
        ]
    )
    assert "approval_rate_pct" in spark.read.parquet(root).columns


def test_only_queries_that_persist_tables_accept_root_option(spark, sample_data, root):
    main(["query", "typed_transactions", f"--data={sample_data}", f"--root={root}"])
    assert "amount_bad" in VersionedTable.open(spark, root).read().columns
    with pytest.raises(SystemExit, match="keeps no tables"):
        main(["query", "fraud_alerts", f"--data={sample_data}", f"--root={root}"])
