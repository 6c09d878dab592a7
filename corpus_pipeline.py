"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. ``sf_dir`` contains ``documents.parquet`` and the
``labels.parquet`` used to train the quality classifier. Usage::

    python corpus_pipeline.py <dataset folder> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from swipelake.llm import queries
from swipelake.llm.exact_dedup import drop_exact_duplicates
from swipelake.llm.mixing import mix_sources
from swipelake.llm.near_duplicates import drop_near_duplicates
from swipelake.llm.packing import pack_chunks
from swipelake.llm.quality import drop_low_quality
from swipelake.session import build_session, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality classifier, treating null text as empty.

    All rows are kept if there are no labels.
    """
    model = queries.fit_quality_model(spark, docs, sf_dir)
    return drop_low_quality(docs, model, queries.QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text, keeping the lowest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source, emitting each row up to three times with its original id.

    Null is treated as a separate source. Documents with no words are dropped.
    """
    return mix_sources(docs, queries.rotating_weights)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk all rows, including repeats, and pack them into 2,048-token sequences.

    Returns the ids and sequence position of each chunk.
    """
    return pack_chunks(queries.build_token_chunks(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared folder."""
    docs = queries.read_documents(spark, sf_dir)
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
