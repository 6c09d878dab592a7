import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from swipelake.llm.packing import assemble_sequences
from swipelake.session import stage
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_packing import reference_chunks


def write_labels(data_dir, labels: dict[int, int]) -> None:
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    table = pa.table([list(labels), list(labels.values())], schema=schema)
    pq.write_table(table, data_dir / "labels.parquet")


def test_stage_outputs_propagate_downstream(spark, tmp_path):
    rng = random.Random(14)
    clean_rows = [
        (n, generate_text(rng, 400), "aa", "big" if n % 5 else "few")
        for n in range(100)
    ]
    # Synthetic spam.
    spam_rows = [
        (n, generate_text(rng, 60).replace(" ", "$$$ "), "aa", "big")
        for n in range(100, 130)
    ]
    duplicate_rows = [(200, clean_rows[1][1].replace(" ", "\n"), "aa", "big")]
    duplicate_rows += [(201, clean_rows[2][1] + " more", "aa", "big")]
    write_labels(tmp_path, {n: int(n < 100) for n in range(0, 130, 2)})

    docs_df, id_counts = (
        documents(
            spark, clean_rows + spam_rows + duplicate_rows + make_edge_case_rows()
        ),
        {},
    )
    input_dtypes = docs_df.dtypes
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, str(tmp_path)))
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))
        )
        assert docs_df.dtypes == input_dtypes

    seeded_ids = {*range(130), 200, 201}
    assert id_counts["quality_classifier"].keys() & seeded_ids == {
        *range(100),
        200,
        201,
    }
    assert id_counts["exact_dedup"].keys() & seeded_ids == {*range(100), 201}
    assert id_counts["jaccard_join"].keys() & seeded_ids == {*range(100)}
    assert [id_counts["source_mix"][n] for n in range(0, 100, 5)] == [3] * 20
    assert sum(id_counts["source_mix"][n] for n in range(100) if n % 5) < 80
    first_chunks_df = corpus_pipeline.pack(spark, docs_df, str(tmp_path)).filter(
        "piece = 0"
    )
    assert (
        Counter(row.doc_id for row in first_chunks_df.collect())
        == id_counts["source_mix"]
    )


def test_packing_stage_preserves_all_tokens(spark, tmp_path):
    rng = random.Random(15)
    rows = [
        (n, generate_text(rng, num_words))
        for n, num_words in enumerate((0, 5, 300, 3000))
    ] * 2
    packed_df = stage(
        corpus_pipeline.pack(spark, documents(spark, rows), str(tmp_path))
    )
    expected_chunks = reference_chunks(rows, 2048)
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected_chunks
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_labels(tmp_path, {})
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
