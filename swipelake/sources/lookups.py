"""Read the lookup lists of known persons, cards, card companies and merchants."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.text import strip
from swipelake.session import run_concurrently
from swipelake.sources.dataset import read_table
from swipelake.sources.lines import read_numbered_lines

# Maps each lookup list to its transaction column.
LOOKUP_FIELDS = {
    "person": "person_name",
    "card": "card_number",
    "company": "card_company",
    "merchant": "merch_name",
}


def lookup_values(lookup_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the lists' trimmed, non-blank values. Duplicates are kept as they act as weights."""
    labelled_dfs = (
        lines_df.select(
            F.lit(name).alias("list_name"),
            F.lit(LOOKUP_FIELDS[name]).alias("field_name"),
            "line_id",
            strip(F.col("line_text")).alias("list_value"),
        )
        for name, lines_df in lookup_dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs).filter(F.col("list_value") != "")


def read_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the values of a dataset's four lookup tables."""
    return lookup_values(
        {name: read_table(spark, data_dir, f"{name}_lines") for name in LOOKUP_FIELDS}
    )


def read_lookup_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read lookup values from text files, one per line. ``paths`` is keyed by list name."""
    read_tasks = (
        partial(read_numbered_lines, spark, [path]) for path in paths.values()
    )
    text_dfs = run_concurrently(spark, read_tasks)
    lookup_dfs = (
        lines_df.withColumnRenamed("line_no", "line_id") for lines_df in text_dfs
    )
    return lookup_values(dict(zip(paths, lookup_dfs)))


def value_weights(values_df: DataFrame) -> DataFrame:
    """Return each distinct value with its count and relative frequency within its list."""
    counts_df = values_df.groupBy("list_name", "field_name", "list_value").agg(
        F.count("*").alias("line_count")
    )
    # Safe to broadcast: one row for each of the four lists.
    sizes_df = F.broadcast(
        values_df.groupBy("list_name").agg(F.count("*").alias("list_size"))
    )
    weight = F.col("line_count") / F.col("list_size")
    return (
        counts_df.join(sizes_df, "list_name")
        .withColumn("weight", weight)
        .drop("list_size")
    )
