"""Queries that run the corpus operators on a dataset's ``documents``, ``labels`` and ``embeddings``."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.llm.exact_dedup import find_exact_duplicates
from swipelake.llm.katz import score_katz, train_katz
from swipelake.llm.languages import identify_languages, train_language_model
from swipelake.llm.licenses import scan_licenses
from swipelake.llm.mixing import Source, plan_mix
from swipelake.llm.near_duplicates import find_near_duplicates
from swipelake.llm.neighbours import build_index, search
from swipelake.llm.packing import tokenize_into_chunks, pack_chunks
from swipelake.llm.quality import QualityModel, score_quality, train_quality_model
from swipelake.llm.repeats import remove_duplicate_substrings

QUALITY_THRESHOLD = 0.3

DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       row_number() OVER (PARTITION BY normal ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
      FROM documents)
WINDOW equal AS (PARTITION BY normal)"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality model on ``docs``, holding out a fifth of the dataset's labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~_in_fold(0, of=5))
    return train_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def rotating_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [1 + i % 3 for i in range(len(sources))]


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into chunks, each with its token ``ids`` and their checksum.

    Loads ``byte_bpe_50k.json`` from the local ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
    """
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    chunks = tokenize_into_chunks(docs, f"file://{tokenizer_path.resolve()}")
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the chunks of ``docs`` into sequences, keeping checksums instead of token ids."""
    return pack_chunks(build_token_chunks(docs, tokenizer_dir).drop("ids"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    docs = read_documents(spark, data_dir)
    meets_threshold = F.col("score") >= QUALITY_THRESHOLD
    return score_quality(docs, fit_quality_model(spark, docs, data_dir)).select(
        "doc_id",
        _in_fold(0, of=5),
        "score",
        meets_threshold.cast("int").alias("predicted"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return stats and each result's hash."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match (null if none) and all detected licences."""
    best_match = F.get("licenses", 0)
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["score"].alias("score"),
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses.license", ",").alias("all_licenses"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and switch count, holding out a third from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    n_switches = F.greatest(F.size("spans") - 1, F.lit(0)).alias("n_switches")
    return predictions.select("doc_id", held_out, "lang_pred", "score", n_switches)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return find_near_duplicates(read_documents(spark, data_dir))


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=10)
    model = train_katz(docs.filter(~held_out), order=3)
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_katz(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2,048 tokens."""
    return build_packing_plan(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for source weights 1, 2, 3, 1, 2, ..."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_mix(read_documents(spark, data_dir), rotating_weights).select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search(build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalised text."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def _in_fold(fold: int, of: int) -> Column:
    """Flag documents in the holdout fold by the CRC32 of their id. Null ids are never held out."""
    fold_id = F.crc32(F.col("doc_id").cast("string").cast("binary")) % of
    return fold_id.eqNullSafe(fold).alias("held_out")
