"""Command-line interface: ``python -m swipelake <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from swipelake import __doc__ as description
from swipelake.catalog import AREAS, get_all_queries, get_area_queries
from swipelake.domain import EXTRACTED, FAILED
from swipelake.functions.periods import MINUTE
from swipelake.ledger.store import JobLedger, Outcome
from swipelake.plans.extraction import DEFAULT_FEED, ROWS_PER_JOB, extract
from swipelake.plans.ingestion import ingest_folders
from swipelake.plans.reporting import JOBS_PER_BATCH, report_on_raw_files
from swipelake.plans.workflow import MAX_ATTEMPTS, run_workflow
from swipelake.quality.codes import with_repaired_codes
from swipelake.reports.bundle import export_as_csv, publish_bundle, read_reports
from swipelake.reports.comparison import compare_reports
from swipelake.session import build_session
from swipelake.sources.job_folders import ROWS_PER_FILE
from swipelake.sources.lookups import LOOKUP_FIELDS
from swipelake.sources.schema import specs_from_json
from swipelake.sources.versioned import VersionedTable
from swipelake.streaming.ingestion import pick_up_jobs
from swipelake.streaming.reporting import report_on_arrivals


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("swipelake").setLevel(logging.INFO)
    return arguments.run(arguments) or 0


def _extract(arguments: argparse.Namespace) -> None:
    """Generate one delivery from lookup lists, write it as CSV and register it in the ledger."""
    ledger = JobLedger(_session(arguments), arguments.ledger)
    print(extract(ledger, arguments.raw_root, **_delivery_options(arguments)).raw_path)


def _run(arguments: argparse.Namespace) -> int:
    """Generate one delivery and process it into ten CSV reports, retrying failed stages."""
    ledger = JobLedger(_session(arguments), arguments.ledger)
    options = _delivery_options(arguments)
    outcome = run_workflow(
        ledger,
        arguments.raw_root,
        arguments.output,
        **options,
        attempts=arguments.attempts,
    )
    print(outcome.processed_path or outcome.error_message)
    return 1 if outcome.status == FAILED else 0


def _delivery_options(arguments: argparse.Namespace) -> dict:
    spark = _session(arguments)
    schema_path = arguments.schema
    return {
        "schema": (
            specs_from_json(spark, schema_path, strict=True)
            if arguments.strict
            else schema_path
        ),
        "lookups": {name: getattr(arguments, f"{name}_list") for name in LOOKUP_FIELDS},
        "row_count": arguments.rows,
        "seed": arguments.seed,
        "year": arguments.year,
        "job_name": arguments.feed,
    }


def _report(arguments: argparse.Namespace) -> int:
    """Write the ten reports for every pending job. Exit with code 1 if any job failed."""
    ledger = JobLedger(_session(arguments), arguments.ledger)
    status_counts = report_on_raw_files(
        ledger,
        arguments.output,
        arguments.raw_root,
        arguments.take_over,
        arguments.jobs_per_wave,
        arguments.csv,
    )
    print(dict(status_counts) or "No job is waiting.")
    return 1 if status_counts[FAILED] else 0


def _jobs(arguments: argparse.Namespace) -> None:
    """Show the most recently updated jobs in the ledger."""
    jobs = JobLedger(_session(arguments), arguments.ledger).jobs()
    _show(jobs.orderBy(jobs.updated_at.desc()), arguments)


def _requeue(arguments: argparse.Namespace) -> None:
    """Requeue the specified jobs, or all stalled jobs, for reporting."""
    ledger = JobLedger(_session(arguments), arguments.ledger)
    if arguments.job:
        ledger.record([Outcome(job_id, EXTRACTED) for job_id in arguments.job])
    else:
        ledger.requeue_stalled(arguments.silent_minutes * MINUTE)


def _ingest(arguments: argparse.Namespace) -> None:
    """Load newly delivered files into a typed table and quarantine invalid ones."""
    spark = _session(arguments)
    ingested = ingest_folders(
        spark, arguments.raw_root, arguments.output, arguments.match_by_name
    )
    print(ingested.transactions.root)


def _bundle(arguments: argparse.Namespace) -> None:
    """Publish the ten reports for an entire typed table as a new bundle."""
    txns = VersionedTable.open(_session(arguments), arguments.table).read()
    if arguments.repair_codes:
        txns = with_repaired_codes(txns)
    print(publish_bundle(txns, arguments.output, as_csv=arguments.csv))


def _export(arguments: argparse.Namespace) -> None:
    """Export a bundle as CSV files for use in a spreadsheet."""
    print(export_as_csv(_session(arguments), arguments.bundle, arguments.output))


def _compare(arguments: argparse.Namespace) -> None:
    """Compare a bundle with an earlier one and count the differing rows per report."""
    spark = _session(arguments)
    old_reports, new_reports = (
        read_reports(spark, path) for path in (arguments.earlier, arguments.bundle)
    )
    compare_reports(old_reports, new_reports).show(truncate=False)


def _compact(arguments: argparse.Namespace) -> None:
    """Compact table partitions fragmented by many small loads."""
    table = VersionedTable.open(_session(arguments), arguments.table)
    compacted = table.in_full_files(arguments.rows_per_file)
    print(
        "Nothing to do."
        if compacted is table
        else f"Version {compacted.commit().version}"
    )


def _pickup(arguments: argparse.Namespace) -> None:
    """Stream new job folders into a typed table, or into a bundle for each job."""
    build_job = report_on_arrivals if arguments.reports else pick_up_jobs
    job = build_job(_session(arguments), arguments.raw_root, arguments.output)
    if arguments.follow:
        job.follow().awaitTermination()
    else:
        job.catch_up()


def _query(arguments: argparse.Namespace) -> None:
    """Run a named query over a dataset."""
    query = get_all_queries()[arguments.name]
    if arguments.root and "root" not in inspect.signature(query).parameters:
        raise SystemExit(f"{arguments.name} keeps no tables, so --root does not apply.")
    options = {"root": arguments.root} if arguments.root else {}
    result = query(_session(arguments), arguments.data, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        _show(result, arguments)


def _list(_: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for area in AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            print(f"  {name}: {query.__doc__}")


def _session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(f"swipelake-{arguments.command}", arguments.master)


def _show(df: DataFrame, arguments: argparse.Namespace) -> None:
    df.show(arguments.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="swipelake", description=description)
    parser.add_argument(
        "--master", help="Spark master, if not started through spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    path_option_help = {
        "--ledger": "folder of the job ledger",
        "--raw-root": "folder that holds the job_id=<id> folders",
        "--table": "folder of a stored table, such as the one that ingest prints",
        "--bundle": "folder of a bundle, such as a job's processed_path",
        "--earlier": "folder of the bundle to compare with",
        "--data": "folder that holds card_txns.parquet and the other tables",
        "--output": "folder to write to",
    }

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(option, required=True, help=path_option_help[option])
        return subparser

    run_parser = add_command("run", _run, "--ledger", "--raw-root", "--output")
    run_parser.add_argument(
        "--attempts", type=int, default=MAX_ATTEMPTS, help="for each stage"
    )
    for command_parser in (
        run_parser,
        add_command("extract", _extract, "--ledger", "--raw-root"),
    ):
        command_parser.add_argument(
            "--schema", required=True, help="JSON file that declares the fields"
        )
        command_parser.add_argument(
            "--strict", action="store_true", help="refuse unknown datatypes"
        )
        for name, field in LOOKUP_FIELDS.items():
            command_parser.add_argument(
                f"--{name}-list", required=True, help=f"one {field} per line"
            )
        command_parser.add_argument("--rows", type=int, default=ROWS_PER_JOB)
        command_parser.add_argument(
            "--seed", type=int, help="equal seeds give equal rows"
        )
        command_parser.add_argument(
            "--year", type=int, help="of the transactions; default: this year"
        )
        command_parser.add_argument(
            "--feed", default=DEFAULT_FEED, help="the job's name in the ledger"
        )

    report_parser = add_command("report", _report, "--ledger", "--output")
    report_parser.add_argument(
        "--raw-root", help="where to look for jobs that have no raw path"
    )
    report_parser.add_argument(
        "--csv", action="store_true", help="write CSV sheets instead of Parquet"
    )
    report_parser.add_argument(
        "--take-over", action="store_true", help="also redo jobs left in RUNNING"
    )
    report_parser.add_argument("--jobs-per-wave", type=int, default=JOBS_PER_BATCH)

    requeue_group = add_command(
        "requeue", _requeue, "--ledger"
    ).add_mutually_exclusive_group(required=True)
    requeue_group.add_argument(
        "--job", action="append", help="id of a job; may be repeated"
    )
    requeue_group.add_argument(
        "--silent-minutes", type=int, help="all jobs RUNNING for longer than this"
    )

    ingest_parser = add_command("ingest", _ingest, "--raw-root", "--output")
    ingest_parser.add_argument(
        "--match-by-name", action="store_true", help="accept changed columns"
    )

    bundle_parser = add_command("bundle", _bundle, "--table", "--output")
    bundle_parser.add_argument(
        "--csv", action="store_true", help="write CSV sheets instead of Parquet"
    )
    bundle_parser.add_argument(
        "--repair-codes", action="store_true", help='count "declined " as Declined'
    )

    add_command("export", _export, "--bundle", "--output")
    add_command("compare", _compare, "--bundle", "--earlier")
    compact_parser = add_command("compact", _compact, "--table")
    compact_parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    pickup_parser = add_command("pickup", _pickup, "--raw-root", "--output")
    pickup_parser.add_argument(
        "--reports", action="store_true", help="write bundles, not a table"
    )
    pickup_parser.add_argument(
        "--follow", action="store_true", help="keep waiting for new folders"
    )

    query_parser = add_command("query", _query, "--data")
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--root", help="folder in which the query keeps its tables between runs"
    )
    query_parser.add_argument(
        "--output", help="new Parquet folder for the whole result"
    )

    for command_parser in (query_parser, add_command("jobs", _jobs, "--ledger")):
        command_parser.add_argument(
            "--show", type=int, default=20, help="number of rows to print"
        )
    add_command("list", _list)
    return parser
