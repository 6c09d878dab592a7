"""Small synthetic text corpora for tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "tu", "ri", "so", "pe"],
    "bb": ["sch", "ung", "keit", "ü", "ver", "ach", "tz", "ein"],
    "cc": ["да", "ни", "ко", "сто", "жи", "ра", "ле", "му"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key count shard score spans licenses size copies node order key _salt label ticket"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate text from random words of one to four syllables."""
    lengths = rng.choices((1, 2, 3, 4), k=num_words)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=k)) for k in lengths)


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Build rows covering nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 30)
    long_text = generate_text(rng, 20_000)
    texts = [None, "", " \t\r\n", "7", "é", "a" * 9000, "no break \0 😀 <|endoftext|>"]
    texts += [
        long_text,
        long_text + " end",
        duplicate_text.replace(" ", "\n\t"),
        duplicate_text.upper(),
    ]
    return [
        *((first_id + i, text, "aa", "odd") for i, text in enumerate(texts)),
        *[(first_id + 20, duplicate_text, "aa", "odd")] * 3,
        (first_id + 20, generate_text(rng, 25), None, None),
        (None, duplicate_text, "aa", None),
        (None, generate_text(rng, 40), None, "odd"),
        (None, None, None, None),
        (-3, generate_text(rng, 12), "aa", ""),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide or need quoting."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    extra_columns = {
        name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, "a.b c")
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def load_sample_rows(data_dir: str) -> list[tuple]:
    """Read the documents of a sample dataset as tuples."""
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=DOCUMENT_SCHEMA.names
    )
    return list(zip(*table.to_pydict().values()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def doc_id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
