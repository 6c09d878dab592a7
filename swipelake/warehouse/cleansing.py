"""Cleansing pipeline for the curated dashboard dataset, with row count reconciliation."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.domain import (
    APPROVED,
    DECLINED,
    FAILED,
    PENDING,
    REVERSED,
    TRANSACTION_COLUMNS,
)
from swipelake.functions.conditions import has_status, present
from swipelake.functions.periods import txn_month
from swipelake.operators.copies import flag_possible_duplicates
from swipelake.operators.joins import Lookup, join_lookup
from swipelake.quality.codes import with_repaired_codes
from swipelake.quality.merchant_names import resolve_merchant_names
from swipelake.quality.recovery import normalize_formats
from swipelake.quality.rules import violates_any_rule, rejected_rows
from swipelake.session import (
    use_small_splits,
    run_concurrently,
    short_lived_stages,
    stage,
)
from swipelake.sources.dataset import cast_transaction_types
from swipelake.sources.schema import FieldSpec
from swipelake.sources.versioned import VersionedTable

_DEDUP_KEY_COLUMNS = ("txn_datetime", "txn_amount", "card_number", "merch_name")


class ReconciliationError(RuntimeError):
    """Raised before publishing if the output does not reconcile with the raw row count."""


class CuratedTables(NamedTuple):
    """The cleaned transactions and the excluded raw rows with their ``reasons``."""

    transactions: VersionedTable
    excluded: VersionedTable


def publish_curated(
    raw_df: DataFrame,
    jobs: DataFrame,
    specs: Sequence[FieldSpec],
    merchants: DataFrame,
    root: str,
) -> CuratedTables:
    """Clean ``raw_df`` and publish it under ``root`` if the row counts reconcile.

    Rows from FAILED jobs are excluded, as are rows that still fail validation after format
    normalization. Malformed codes are repaired and merchant names are matched to ``merchants``.
    Transactions are then deduplicated, with ``source_rows`` counting the input rows for each.
    """
    spark = raw_df.sparkSession
    failed_jobs = Lookup(
        jobs.filter(F.col("status") == FAILED).select("job_id"), ["job_id"]
    )
    eligible_df = failed_jobs.join(raw_df, "left_anti")
    is_invalid = violates_any_rule(raw_df, specs)
    with short_lived_stages(spark):
        rejected_df = rejected_rows(eligible_df, specs).withColumn(
            "original", F.struct("*")
        )
        normalized_df = stage(normalize_formats(rejected_df).drop("reasons"))
        valid_df = stage(
            eligible_df.unionByName(normalized_df.drop("original")).filter(~is_invalid)
        )
        failed_txns = failed_jobs.join(raw_df, "left_semi").withColumn(
            "reasons", F.lit("failed_job")
        )
        excluded_df = failed_txns.unionByName(
            normalized_df.filter(is_invalid).select("original.*")
        )

        name_mapping = resolve_merchant_names(valid_df, merchants)
        cleaned_df = join_lookup(
            with_repaired_codes(valid_df),
            name_mapping,
            ["merch_name"],
            load="txn_count",
        )
        cleaned_df = cleaned_df.withColumn(
            "merch_name", F.coalesce("listed_name", "merch_name")
        )
        deduped_df = _deduplicate_transactions(
            cast_transaction_types(cleaned_df.select(*raw_df.columns))
        ).select("*", txn_month())
        txn_table = VersionedTable.open(spark, f"{root}/transactions", "txn_month")
        excluded_table = VersionedTable.open(spark, f"{root}/excluded")
        writes = partial(txn_table.overwrite, deduped_df), partial(
            excluded_table.overwrite, excluded_df
        )
        with use_small_splits(spark):
            raw_count, staged_txns, staged_excluded = run_concurrently(
                spark, [raw_df.count, *writes]
            )

    (included_count,) = (
        staged_txns.read().agg(F.zeroifnull(F.sum("source_rows"))).first()
    )
    if (
        accounted_count := included_count + staged_excluded.read().count()
    ) != raw_count:
        raise ReconciliationError(
            f"{accounted_count} rows are accounted for, of {raw_count}."
        )
    return CuratedTables(
        excluded=staged_excluded.commit(), transactions=staged_txns.commit()
    )


def _deduplicate_transactions(txns: DataFrame) -> DataFrame:
    """Deduplicate by card, time, merchant and amount, keeping all rows with an incomplete key.

    Status priority is Approved, then other final statuses, then Pending. Ties are broken by the
    greatest values in the remaining columns. Only duplicate candidates are sorted and shuffled.
    """
    flagged_df = flag_possible_duplicates(txns, _DEDUP_KEY_COLUMNS)
    is_candidate = F.col("may_repeat") & present(*_DEDUP_KEY_COLUMNS)
    passthrough_df = (
        flagged_df.filter(~is_candidate)
        .drop("may_repeat")
        .withColumn("source_rows", F.lit(1))
    )
    non_key_columns = [
        name
        for name in ("job_id", *TRANSACTION_COLUMNS)
        if name not in _DEDUP_KEY_COLUMNS
    ]
    status_priority = (
        F.when(has_status(APPROVED), 3)
        .when(has_status(DECLINED, REVERSED), 2)
        .when(has_status(PENDING), 1)
    )
    deduped_df = (
        flagged_df.filter(is_candidate)
        .groupBy(*_DEDUP_KEY_COLUMNS)
        .agg(
            F.max(F.struct(status_priority, *non_key_columns)).alias("best"),
            F.count("*").alias("source_rows"),
        )
        .select(
            *_DEDUP_KEY_COLUMNS,
            *(f"best.{name}" for name in non_key_columns),
            "source_rows",
        )
    )
    return passthrough_df.unionByName(deduped_df)
