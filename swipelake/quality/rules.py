"""Validate raw transactions against the constraints of the declared schema.

Nulls are always valid, and a rule is skipped if the field does not declare its constraint.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.functions.conditions import any_of
from swipelake.functions.parsing import is_unparseable, read_decimal, read_time
from swipelake.session import run_concurrently
from swipelake.sources.schema import FieldSpec
from swipelake.sources.versioned import VersionedTable, publish


class ValidationResult(NamedTuple):
    """The output tables of a validation. Each input row is in exactly one of them."""

    valid: VersionedTable
    quarantine: VersionedTable


def too_long(spec: FieldSpec) -> Column:
    """Flag values that exceed the field's maximum length in code points."""
    if spec.max_length is None:
        return F.lit(False)
    # Check byte length first: it needs no string scan and is an upper bound on code points.
    exceeds_limit = (F.octet_length(spec.name) > spec.max_length) & (
        F.length(spec.name) > spec.max_length
    )
    return F.isnotnull(spec.name) & exceeds_limit


def unreadable(spec: FieldSpec) -> Column:
    """Flag values that cannot be parsed with the field's decimal type or timestamp format."""
    text, parsed_cols = F.col(spec.name), []
    if spec.is_decimal:
        parsed_cols.append(read_decimal(text, spec.precision, spec.scale))
    if spec.date_format is not None:
        parsed_cols.append(read_time(text, spec.date_format))
    return any_of(is_unparseable(text, parsed_col) for parsed_col in parsed_cols)


def excess_scale(spec: FieldSpec) -> Column:
    """Flag parseable numbers with more decimal places than the field's scale."""
    if not spec.is_decimal:
        return F.lit(False)
    text = F.col(spec.name)
    return text.rlike(rf"\.\d{{{spec.scale + 1}}}") & spec.read(text).isNotNull()


# Excess decimal places are lost in parsing. This is tracked in metrics but does not reject the row.
REJECTING_RULES = {"too_long": too_long, "unreadable": unreadable}
RULES = {**REJECTING_RULES, "excess_scale": excess_scale}


def rule_metrics(raw_df: DataFrame, specs: Sequence[FieldSpec]) -> DataFrame:
    """Count nulls and violations of each rule per declared field, in a single scan."""
    metric_names = ("row_count", "null_count", *RULES)
    field_metrics = (
        F.struct(
            F.lit(spec.name),
            F.count("*"),
            F.count_if(F.isnull(spec.name)),
            *(F.count_if(rule(spec)) for rule in RULES.values()),
        )
        for spec in _applicable_specs(raw_df, specs)
    )
    schema = ", ".join(
        ["field_name: string", *(f"{name}: bigint" for name in metric_names)]
    )
    metrics = F.array(*field_metrics).cast(f"array<struct<{schema}>>")
    return raw_df.agg(metrics.alias("metrics")).select(F.inline("metrics"))


def violates_any_rule(raw_df: DataFrame, specs: Sequence[FieldSpec]) -> Column:
    """Flag rows of ``raw_df`` that violate any rejecting rule."""
    return any_of(_rule_violations(raw_df, specs).values())


def valid_rows(raw_df: DataFrame, specs: Sequence[FieldSpec]) -> DataFrame:
    """Return the rows that pass validation, cast to their declared types."""
    typed_cols = {
        spec.name: spec.read(F.col(spec.name))
        for spec in _applicable_specs(raw_df, specs)
    }
    return raw_df.filter(~violates_any_rule(raw_df, specs)).withColumns(typed_cols)


def rejected_rows(raw_df: DataFrame, specs: Sequence[FieldSpec]) -> DataFrame:
    """Return the raw rows that fail validation, with ``reasons`` such as "city:too_long"."""
    violations = _rule_violations(raw_df, specs)
    reasons = F.concat_ws(
        ",", *(F.when(violations[label], label) for label in sorted(violations))
    )
    return raw_df.filter(any_of(violations.values())).withColumn("reasons", reasons)


def validate(
    raw_df: DataFrame, specs: Sequence[FieldSpec], root: str
) -> ValidationResult:
    """Write valid rows to a typed table and rejected rows to a quarantine table."""
    outputs = zip(
        ValidationResult._fields,
        (valid_rows(raw_df, specs), rejected_rows(raw_df, specs)),
    )
    write_tasks = (partial(publish, df, f"{root}/{name}") for name, df in outputs)
    return ValidationResult(*run_concurrently(raw_df.sparkSession, write_tasks))


def _rule_violations(
    raw_df: DataFrame, specs: Sequence[FieldSpec]
) -> dict[str, Column]:
    return {
        f"{spec.name}:{name}": rule(spec)
        for spec in _applicable_specs(raw_df, specs)
        for name, rule in REJECTING_RULES.items()
    }


def _applicable_specs(raw_df: DataFrame, specs: Sequence[FieldSpec]) -> list[FieldSpec]:
    return [spec for spec in specs if spec.name in raw_df.columns]
