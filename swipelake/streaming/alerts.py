"""Streaming alerts and rankings on typed transactions, using the same rules as batch reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipelake.domain import DECLINED
from swipelake.fraud.verdicts import CARD_DAY_KEY, get_defrauded_cards
from swipelake.functions.conditions import has_status, present
from swipelake.functions.periods import txn_date, txn_month
from swipelake.operators.joins import Lookup, join_lookup
from swipelake.operators.sequences import block_of, add_sequence_numbers
from swipelake.reports.standard import (
    DECLINE_COUNT_THRESHOLD,
    fraud_alerts,
    geographic_risk,
    is_high_risk,
)
from swipelake.session import checkpoint
from swipelake.sources.versioned import VersionedTable
from swipelake.streaming.sinks import StreamJob, append_to_files, apply_to_table


def live_fraud_alerts(
    txns: DataFrame, root: str, above: int = DECLINE_COUNT_THRESHOLD
) -> StreamJob:
    """Upsert an alert once a card-day exceeds ``above`` declines, counting all late-arriving rows.

    The table is partitioned by ``txn_month``, and each batch rewrites only the affected months.
    """
    alerts_df = fraud_alerts(txns, above=above).select("*", txn_month("txn_date"))
    return apply_to_table(
        alerts_df,
        root,
        "update",
        lambda table, df: table.upsert(df, CARD_DAY_KEY),
        "txn_month",
    )


def final_fraud_alerts(
    txns: DataFrame,
    root: str,
    watermark_delay: str = "1 day",
    above: int = DECLINE_COUNT_THRESHOLD,
) -> StreamJob:
    """Append each card-day alert once, after the watermark on declines passes the end of the day.

    The day's state is then evicted, and any later rows for that day are dropped.
    """
    # The watermark starts at the epoch, so pre-1970 rows would be late from the first batch.
    event_time = F.greatest("txn_datetime", F.timestamp_seconds(F.lit(0)))
    counts_df = (
        txns.filter(has_status(DECLINED) & present("txn_datetime"))
        .select("card_number", txn_date(), event_time.alias("event_time"))
        .withWatermark("event_time", watermark_delay)
        .groupBy(F.window("event_time", "1 day"), *CARD_DAY_KEY)
        .agg(F.count("*").alias("decline_count"))
    )
    return append_to_files(
        counts_df.filter(F.col("decline_count") > above).drop("window"), root
    )


def high_risk_alerts(
    txns: DataFrame, read_reviews: Callable[[], DataFrame], root: str
) -> StreamJob:
    """Append high-risk transactions, flagging cards with confirmed fraud as of transaction time.

    ``read_reviews`` is called for every batch, so a running stream picks up new verdicts.
    """
    alerts_df = txns.filter(is_high_risk()).select(
        "job_id",
        "card_number",
        F.col("txn_datetime").alias("txn_time"),
        "merch_name",
        "merch_cat",
        "city",
        F.col("txn_amount").alias("amount"),
    )

    def flag_and_append(table: VersionedTable, batch_df: DataFrame) -> VersionedTable:
        fraud_cards_df = get_defrauded_cards(read_reviews()).select(
            "card_number", "confirmed_at"
        )
        is_known_fraud = F.coalesce(
            F.col("confirmed_at") <= F.col("txn_time"), F.lit(False)
        )
        enriched_df = (
            Lookup(fraud_cards_df, ["card_number"]).narrowed_to(batch_df).join(batch_df)
        )
        return table.append(
            enriched_df.select(*batch_df.columns, is_known_fraud.alias("known_fraud"))
        ).compacted()

    schema = StructType(list(alerts_df.schema)).add("known_fraud", "boolean")
    return apply_to_table(alerts_df, root, "append", flag_and_append, schema=schema)


def city_risk_ranking(txns: DataFrame, root: str) -> StreamJob:
    """Publish the ranked risk scores of all cities as a new version after every batch."""
    scores_df = geographic_risk(txns)

    def replace_ranking(table: VersionedTable, cities_df: DataFrame) -> VersionedTable:
        return table.overwrite(rank_cities(checkpoint(cities_df)))

    schema = StructType(list(scores_df.schema)).add("risk_rank", "integer")
    return apply_to_table(scores_df, root, "complete", replace_ranking, schema=schema)


def rank_cities(cities_df: DataFrame) -> DataFrame:
    """Add ``risk_rank``, equivalent to SQL ``RANK`` by descending score with nulls last.

    Only distinct scores are sorted, since most cities share a few low scores.
    """
    sort_key = F.coalesce(-F.col("risk_score").cast("long"), F.lit(2**32))
    keyed_df = cities_df.withColumn("place", sort_key)
    counts_df = keyed_df.groupBy("place").count()
    scores_df = add_sequence_numbers(
        counts_df, [], ["place"], block_of("place"), weight="count"
    )
    rank = (F.col("position") - F.col("count") + 1).cast("int").alias("risk_rank")
    ranked_df = join_lookup(
        keyed_df, scores_df.select("place", "count", rank), ["place"], load="count"
    )
    return ranked_df.select(*cities_df.columns, "risk_rank")
