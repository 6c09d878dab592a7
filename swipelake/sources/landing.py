"""Parse the lines of landing files into records, tolerating malformed input.

Lines come from ``swipelake.sources.lines`` or from a table with a ``line_no`` column. Headers are
validated once per file and joined to the lines, so even a very large file is parsed in parallel.
A single pass then stages well-formed lines as typed records. Only the unparsed lines keep their
raw text and are numbered, so that they can be merged into multiline records or quarantined.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipelake.domain import TRANSACTION_COLUMNS
from swipelake.functions.conditions import all_of
from swipelake.functions.csv import (
    field_at,
    has_open_quote,
    is_well_formed,
    split_fields,
)
from swipelake.functions.text import is_blank
from swipelake.operators.joins import Lookup
from swipelake.session import checkpoint, checkpoint_and_measure, stage
from swipelake.sources.dataset import cast_transaction_types
from swipelake.sources.job_folders import decode_job_id
from swipelake.sources.lines import SCAN_POSITION, with_line_numbers
from swipelake.sources.literals import no_rows

# Columns that a header must contain for the file to be parsed by name.
REQUIRED_COLUMNS = ("card_number", "txn_datetime", "txn_amount")

# Undeclared header names become new columns. This map only holds values whose column name is empty
# or collides with another under Spark's case-insensitive name resolution.
OTHER_COLUMNS = "other_columns"

# Block size for the range join of lines to quoted spans. A record may span any number of blocks.
_LINES_PER_BLOCK = 256

_RESERVED_COLUMNS = (
    "",
    "file_path",
    "job_id",
    "_write",
    OTHER_COLUMNS,
    *TRANSACTION_COLUMNS,
)
_DATA_FILE_PATTERN = r"/[^/_.][^/]*\.csv\z"
_QUARANTINE_SCHEMA = (
    "file_path string, job_id string, line_no bigint, line_text string, reason string"
)


class ParsedRecords(NamedTuple):
    """Parse result. Every non-blank line after a data file's header is loaded or quarantined.

    ``files`` holds each data file's ``file_path``, ``job_id`` and ``is_accepted`` flag.
    """

    loaded: DataFrame
    quarantined: DataFrame
    files: DataFrame


def path_job_id() -> Column:
    """Extract the job ID from ``file_path``; null for hidden, temporary or other non-data files."""
    return F.get(path_job_ids(), 0).alias("job_id")


def path_job_ids() -> Column:
    """Return ``path_job_id`` as an array of zero or one job IDs."""
    return F.regexp_extract_all(
        "file_path", F.lit(f"/job_id=([^/]+){_DATA_FILE_PATTERN}"), 1
    )


def folder_job_ids() -> Column:
    """Return ``path_job_ids`` with Spark's escaping of partition folder names decoded."""
    return F.transform(path_job_ids(), decode_job_id)


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's job ID, line count and header differences from the declared schema."""
    names = F.coalesce("names", F.array())
    expected_names = F.lit(list(TRANSACTION_COLUMNS))
    is_data_file = F.isnotnull("job_id")
    verdict = (
        F.when(~is_data_file, "ignored")
        .when(names == expected_names, "accepted")
        .when(F.sort_array(names) == F.sort_array(expected_names), "reordered")
        .otherwise("mismatch")
    )
    missing_columns = F.array_join(F.array_except(expected_names, names), ",")
    extra_count = F.size(F.filter(names, lambda name: ~name.isin(*TRANSACTION_COLUMNS)))
    headers = _extract_headers(lines).select("*", path_job_id())
    return headers.select(
        "file_path",
        "job_id",
        "line_count",
        verdict.alias("verdict"),
        F.when(is_data_file, missing_columns).alias("missing_columns"),
        F.when(is_data_file, extra_count).alias("extra_count"),
    )


def parse_records_strict(lines: DataFrame, job_ids: Column) -> ParsedRecords:
    """Parse typed records from files whose header exactly matches the declared schema.

    ``job_ids`` derives a file's job IDs from ``file_path``. Every row is emitted once per job.
    """
    is_accepted = F.col("names") == F.lit(list(TRANSACTION_COLUMNS))
    width = F.when(is_accepted, len(TRANSACTION_COLUMNS))
    layouts = _extract_data_headers(lines, job_ids).withColumn("width", width)
    column_exprs = [
        field_at(F.col("fields"), F.lit(index))
        for index in range(len(TRANSACTION_COLUMNS))
    ]
    return _parse_records(lines, layouts, TRANSACTION_COLUMNS, column_exprs)


def parse_records_by_name(
    lines: DataFrame, job_ids: Column, known_columns: Sequence[str] = ()
) -> ParsedRecords:
    """Parse typed records from files whose header has all required columns and no duplicates.

    Columns are matched by exact name. Missing columns are null and undeclared ones are kept as
    strings. When names differ only in case, the one in ``known_columns`` takes precedence.
    """
    names = F.col("names")
    is_valid_header = all_of(
        F.array_contains(names, name) for name in REQUIRED_COLUMNS
    ) & (F.size(F.array_distinct(names)) == F.size(names))
    headers = _extract_data_headers(lines, job_ids)
    headers = checkpoint(headers.withColumn("names", F.when(is_valid_header, names)))
    columns = [*TRANSACTION_COLUMNS, *_find_new_columns(headers, known_columns)]
    index_by_name = F.map_from_arrays(names, F.transform(names, lambda _, index: index))
    layouts = headers.withColumn("indexed", index_by_name).select(
        *headers.columns,
        F.array_size(names).alias("width"),
        F.transform(F.lit(columns), lambda name: F.col("indexed")[name]).alias(
            "positions"
        ),
        F.map_filter("indexed", lambda name, _: ~name.isin(*columns)).alias(
            "other_positions"
        ),
    )
    fields = F.col("fields")
    column_exprs = [
        field_at(fields, F.get("positions", index)) for index in range(len(columns))
    ]
    other_values = F.transform_values(
        "other_positions", lambda _, index: field_at(fields, index)
    )
    return _parse_records(
        lines, layouts, [*columns, OTHER_COLUMNS], [*column_exprs, other_values]
    )


def _has_line_numbers(lines: DataFrame) -> bool:
    return "line_no" in lines.columns


def _line_text(lines: DataFrame) -> Column:
    """Return the line text without its line terminator."""
    text = F.col("line_text")
    return text if _has_line_numbers(lines) else _strip_carriage_return(text)


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``line_count`` and first line, raw (``header``) and split (``names``)."""
    if _has_line_numbers(lines):
        header = F.max(F.when(F.col("line_no") == 1, F.col("line_text")))
    else:
        first_split_scan_id = F.when(F.col("split") == 0, F.col("scan_id"))
        header = _strip_carriage_return(F.min_by("line_text", first_split_scan_id))
    return lines.groupBy("file_path").agg(
        F.count("*").alias("line_count"),
        header.alias("header"),
        F.split(header, ",").alias("names"),
    )


def _extract_data_headers(lines: DataFrame, job_ids: Column) -> DataFrame:
    # Drop files with explode: a filter would be pushed below the aggregation and run on every line.
    wrapped_job_ids = F.when(
        F.col("file_path").rlike(_DATA_FILE_PATTERN) & (F.size(job_ids) > 0),
        F.array(job_ids),
    )
    return _extract_headers(lines).select(
        "*", F.explode(wrapped_job_ids).alias("job_ids")
    )


def _find_new_columns(headers: DataFrame, known_columns: Sequence[str]) -> list[str]:
    header_names = {
        name for (name,) in headers.select(F.explode("names")).distinct().collect()
    }
    canonical_names = dict.fromkeys(_RESERVED_COLUMNS)
    for name in (*known_columns, *sorted(header_names, reverse=True)):
        canonical_names.setdefault(name.upper().lower(), name)
    return sorted(header_names.intersection(canonical_names.values()))


def _parse_records(
    lines: DataFrame,
    layouts: DataFrame,
    columns: Sequence[str],
    column_exprs: Sequence[Column],
) -> ParsedRecords:
    """Parse the lines of files whose layout has a non-null ``width``, and quarantine the rest.

    ``column_exprs`` extract ``columns`` from each line's ``fields`` using its file's layout.
    """
    layouts = Lookup(layouts.drop("names"), ["file_path"], load="line_count")
    text = _line_text(lines)
    fields = F.col("fields")
    width = F.col("width")
    position_cols = ["line_no"] if _has_line_numbers(lines) else SCAN_POSITION
    # Alias undeclared columns until the end to avoid collisions with this module's own columns.
    aliases = [
        name if name in TRANSACTION_COLUMNS else f"slot_{index}"
        for index, name in enumerate(columns)
    ]

    def to_typed_records(split_lines: DataFrame, *keep_cols: str) -> DataFrame:
        return cast_transaction_types(
            split_lines.select(
                *keep_cols,
                *(expr.alias(alias) for expr, alias in zip(column_exprs, aliases)),
            )
        )

    def explode_job_ids(rows: DataFrame, *keep_cols: str | Column) -> DataFrame:
        return rows.select(
            "file_path", F.explode("job_ids").alias("job_id"), *keep_cols
        )

    is_parseable = F.isnotnull(width) & (text != F.col("header")) & is_well_formed(text)
    matches_width = F.coalesce(F.array_size(fields) == width, F.lit(False))
    classified = layouts.join(lines, "inner").withColumn(
        "fields", F.when(is_parseable, split_fields(text))
    )
    classified = classified.withColumns(
        {
            "fields": F.when(matches_width, fields),
            "line_text": F.when(~matches_width, F.col("line_text")),
        }
    )
    staged, metrics = checkpoint_and_measure(
        to_typed_records(
            classified, "file_path", "job_ids", *position_cols, "line_text"
        ),
        stage,
        doubtful=F.count("line_text"),
        open_quotes=F.count_if(has_open_quote(F.col("line_text"))),
    )
    loaded = explode_job_ids(staged.filter(F.isnull("line_text")), *aliases)
    quarantined = no_rows(lines.sparkSession, _QUARANTINE_SCHEMA)

    # In a clean file, the header is the only unparsed line.
    if metrics["doubtful"] > layouts.rows.filter(F.isnotnull(width)).count():
        unparsed = staged.select("file_path", *position_cols, "line_text").dropna(
            subset="line_text"
        )
        unparsed = layouts.join(unparsed, "inner")
        if not _has_line_numbers(lines):
            unparsed = with_line_numbers(unparsed, staged)
            may_span_lines = metrics["open_quotes"] > 1
            unparsed = stage(
                _merge_multiline_records(unparsed) if may_span_lines else unparsed
            )
        is_header = F.col("line_no") == 1
        is_record = (F.col("line_no") != 1) & ~is_blank(text)
        # Quarantine a rejected file's first line too: it may be a record if the header is missing.
        reason = F.when(F.isnull(width) & (is_header | is_record), "bad_header").when(
            is_record & ~matches_width, "wrong_field_count"
        )
        unparsed = unparsed.withColumn("fields", split_fields(text))
        recovered = to_typed_records(
            unparsed.filter(is_record & matches_width), "file_path", "job_ids"
        )
        loaded = loaded.union(explode_job_ids(recovered, *aliases))
        rejected = unparsed.filter(reason.isNotNull())
        quarantined = explode_job_ids(
            rejected, "line_no", text.alias("line_text"), reason.alias("reason")
        )
    file_statuses = explode_job_ids(
        layouts.rows, F.isnotnull(width).alias("is_accepted")
    )
    return ParsedRecords(
        loaded.toDF("file_path", "job_id", *columns), quarantined, file_statuses
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines from one unbalanced quote to the next if they form a valid record.

    A line truncated inside a quoted field fails validation, so it does not consume later lines.
    """
    line_no = F.col("line_no")
    accepted = lines.filter(F.isnotnull("width"))
    open_quote_lines = accepted.filter(has_open_quote(F.col("line_text")))
    next_quote_line_no = F.lead(line_no).over(
        Window.partitionBy("file_path").orderBy(line_no)
    )
    spans = open_quote_lines.select(
        "file_path", line_no.alias("start"), next_quote_line_no.alias("end")
    )
    valid_spans = _filter_valid_spans(
        _select_lines_in_spans(accepted, spans.dropna(subset="end"))
    )
    span_lines = _select_lines_in_spans(
        accepted, checkpoint(_drop_overlapping_spans(valid_spans))
    )
    ordered_texts = F.sort_array(F.collect_list(F.struct(line_no, "line_text")))[
        "line_text"
    ]
    first_line = F.min_by(F.struct(*lines.columns), line_no)
    merged_record = first_line.withField(
        "line_text", F.concat_ws("\n", ordered_texts)
    ).alias("whole")
    merged = (
        span_lines.groupBy("file_path", "start").agg(merged_record).select("whole.*")
    )
    unmerged = accepted.join(
        span_lines.select("file_path", line_no), ["file_path", "line_no"], "left_anti"
    )
    return lines.filter(F.isnull("width")).unionByName(unmerged).unionByName(merged)


def _select_lines_in_spans(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Range-join lines to the spans that contain them, adding the inclusive ``start`` and ``end``."""

    def get_block_id(column: str) -> Column:
        return F.floor(F.col(column) / _LINES_PER_BLOCK)

    span_blocks = spans.withColumn(
        "block", F.explode(F.sequence(get_block_id("start"), get_block_id("end")))
    )
    candidates = lines.withColumn("block", get_block_id("line_no")).join(
        span_blocks, ["file_path", "block"]
    )
    return candidates.filter(F.col("line_no").between(F.col("start"), F.col("end")))


def _filter_valid_spans(span_lines: DataFrame) -> DataFrame:
    """Return spans that form a valid record, checking each line separately with balanced quotes."""
    line_no, text, start, end = map(F.col, ("line_no", "line_text", "start", "end"))
    balanced_text = F.concat(
        F.when(line_no > start, '"').otherwise(""),
        F.when(line_no < end, F.concat(text, F.lit('\n"'))).otherwise(
            _strip_carriage_return(text)
        ),
    )
    newline_count = end - start
    is_valid = (
        (F.count("*") == newline_count + 1)
        & F.bool_and(is_well_formed(balanced_text))
        & (F.sum(F.size(split_fields(balanced_text))) - newline_count == F.col("width"))
    )
    validated = span_lines.groupBy("file_path", "start", "end", "width").agg(
        is_valid.alias("is_proper")
    )
    return validated.filter("is_proper").select("file_path", "start", "end")


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep alternate spans in each overlapping chain so that no line belongs to two records."""
    file_window = Window.partitionBy("file_path").orderBy("start")
    is_chain_start = ~F.lag("end").over(file_window).eqNullSafe(F.col("start"))
    ranked = spans.withColumns(
        {"rank": F.row_number().over(file_window), "is_first": is_chain_start}
    )
    chain_index = F.col("rank") - F.max(F.when(F.col("is_first"), F.col("rank"))).over(
        file_window
    )
    indexed = ranked.withColumn("in_chain", chain_index)
    return indexed.filter(F.col("in_chain") % 2 == 0).select(*spans.columns)
