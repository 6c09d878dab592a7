"""CSV line parsing for files whose schema is unknown until the header is read.

``from_csv`` requires a fixed schema and does not report a line's field count. These expressions
follow the same dialect: comma delimiters, optional double quotes, and backslash escapes for quotes
and backslashes inside quoted fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unterminated quoted field extends to the end of the line.
_QUOTED_FIELD_PATTERN = r'"((?:[^"\\]++|\\.?)*+)(?:"|\z)'


def split_fields(line: Column) -> Column:
    """Split a line into fields and remove enclosing quotes, without trimming whitespace."""
    unquoted_fields = F.transform(_split_raw_fields(line), _unquote)
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def has_open_quote(line: Column) -> Column:
    """Return true if a line has an odd number of unescaped quotes."""
    quote_count = F.length(F.regexp_replace(line, r'(?s)\\.?|[^"\\]++', ""))
    return line.contains('"') & (quote_count % 2 == 1)


def is_well_formed(record: Column) -> Column:
    """Return true if every field in a record is either fully quoted or contains no quotes."""
    field = r'(?:"(?:[^"\\]++|\\.)*+"|[^,"\n]*+)'
    return ~record.contains('"') | record.rlike(rf"(?s)^{field}(?:,{field})*+\z")


def field_at(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of range."""
    return F.nullif(F.get(fields, index), F.lit(""))


def _split_raw_fields(line: Column) -> Column:
    pattern = F.lit(rf"(?s),({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)")
    return F.regexp_extract_all(F.concat(F.lit(","), line), pattern, 1)


def _unquote(field: Column) -> Column:
    pattern = rf"(?s)^{_QUOTED_FIELD_PATTERN}\z"
    content = F.regexp_replace(F.regexp_extract(field, pattern, 1), r'\\(["\\])', "$1")
    return F.when(field.startswith('"') & field.rlike(pattern), content).otherwise(
        field
    )
