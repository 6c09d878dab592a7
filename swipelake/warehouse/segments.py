"""Customer segments over time, as versioned snapshots and SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipelake.domain import APPROVED
from swipelake.functions.conditions import has_status, present
from swipelake.functions.money import TOTAL_TYPE, total
from swipelake.functions.periods import txn_month
from swipelake.operators.joins import join_null_safe
from swipelake.reports.standard import CUSTOMER, spend_segment
from swipelake.sources.versioned import VersionedTable, publish


def publish_segments(txns: DataFrame, root: str) -> int:
    """Publish customer segments from ``txns`` as a new table version and return its number."""
    approved_txns = txns.filter(has_status(APPROVED))
    segments = approved_txns.groupBy(*CUSTOMER).agg(
        spend_segment(total()).alias("segment"), total().alias("spend")
    )
    return publish(segments, root).version


def segment_changes(
    spark: SparkSession, root: str, old_version: int, new_version: int
) -> DataFrame:
    """Return customers who were added or changed segment between two table versions."""

    def read_version(version: int, prefix: str) -> DataFrame:
        renames = {name: f"{prefix}_{name}" for name in ("segment", "spend")}
        return (
            VersionedTable.open(spark, root, version=version)
            .read()
            .withColumnsRenamed(renames)
        )

    joined_df = join_null_safe(
        read_version(new_version, "new"),
        read_version(old_version, "old"),
        CUSTOMER,
        "left",
    )
    return joined_df.filter(
        ~F.col("old_segment").eqNullSafe(F.col("new_segment"))
    ).select(*CUSTOMER, "old_segment", "old_spend", "new_segment", "new_spend")


def segment_history(txns: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer segments from cumulative spend at each month end.

    ``valid_from`` is the inclusive start month and ``valid_to`` the exclusive end month, or null
    for the current segment. Approved transactions without a timestamp are excluded.
    """
    customer_window = Window.partitionBy(*CUSTOMER).orderBy("valid_from")
    return (
        txns.filter(has_status(APPROVED) & present("txn_datetime"))
        .groupBy(*CUSTOMER, txn_month().alias("valid_from"))
        .agg(total().alias("spend"))
        .withColumn(
            "spend_so_far", F.sum("spend").over(customer_window).cast(TOTAL_TYPE)
        )
        .withColumn("segment", spend_segment(F.col("spend_so_far")))
        .withColumn("previous_segment", F.lag("segment").over(customer_window))
        .filter(~F.col("segment").eqNullSafe(F.col("previous_segment")))
        .withColumn("valid_to", F.lead("valid_from").over(customer_window))
        .select(
            *CUSTOMER,
            "valid_from",
            "valid_to",
            "segment",
            "previous_segment",
            "spend_so_far",
        )
    )
