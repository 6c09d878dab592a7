import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swipelake.llm import arrays
from swipelake.llm.frames import KeyedRows
from swipelake.llm.parcels import (
    PAYLOAD_SCHEMA,
    Exchange,
    serialize_records,
    deserialize_payloads,
    deserialize_records,
)
from swipelake.llm.texts import Texts, rebatch_by_size
from tests.comparison import collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, split_words

TEXTS = st.lists(st.text("ab \t\n\x0b\0é 😀", max_size=40), min_size=1, max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_words_are_tokenized_and_hashed_by_content(texts):
    batch = Texts.of(pa.array(["skipped", *texts])[1:])
    spans = batch.words()
    words = [word for text in texts for word in split_words(text)]
    assert spans.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        batch.hashes(spans).tolist()
        == Texts.of(pa.array(words, pa.string())).hashes().tolist()
    )
    assert len(set(batch.hashes(spans))) == len(set(words))


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=4), st.integers(1, 400))
def test_rebatching_preserves_texts_and_order(batches, size):
    output_batches = rebatch_by_size(
        (pa.record_batch({"text": texts}) for texts in batches), size
    )
    assert [
        text for batch in output_batches for text in batch["text"].to_pylist()
    ] == sum(batches, [])


def test_group_hashes_distinguishes_low_bits():
    first_indices, group_ids = arrays.group_hashes(
        np.array([5, 4, 5, 2**63, 4], np.uint64)
    )
    assert (first_indices.tolist(), group_ids.tolist()) == ([1, 0, 3], [1, 0, 1, 2, 0])


def test_row_keys_are_unique_and_do_not_depend_on_partitioning(spark):
    docs_df = documents(spark, make_edge_case_rows())
    partitioned_rows, coalesced_rows = (
        dict(collect_rows(KeyedRows(df).rows.select("row_key", F.to_json("row"))))
        for df in (docs_df, docs_df.coalesce(1))
    )
    assert partitioned_rows == coalesced_rows and len(partitioned_rows) == len(
        make_edge_case_rows()
    )


def test_record_serialization_round_trips():
    dtypes = (np.uint64, np.int64, np.uint16, np.float64, bool)
    records = {str(dtype): np.array([0, 7, 0, 2**15] * 5, dtype) for dtype in dtypes}
    records |= {f"no {dtype}": np.zeros(0, dtype) for dtype in dtypes}
    np.testing.assert_equal(deserialize_records(serialize_records(records)), records)


def test_multi_stage_exchange_routes_payloads_to_target_shards(spark):
    exchange = Exchange(shards=23, fan_out=3)

    def pack_batches(batches):
        for batch in batches:
            payloads = exchange.pack(
                {"id": batch["id"].to_numpy()}, batch["id"].to_numpy() % 23
            )
            assert len(payloads) <= 3
            yield from payloads.to_batches()

    def unpack_payloads(payloads):
        ids = deserialize_payloads(payloads)["id"]
        return pa.table({"id": ids, "shard": pa.repeat(payloads["shard"][0], len(ids))})

    grouped_payloads = exchange.deliver(
        spark.range(0, 500, 1, 4).mapInArrow(pack_batches, PAYLOAD_SCHEMA)
    )
    actual = collect_rows(
        grouped_payloads.applyInArrow(unpack_payloads, "id long, shard int")
    )
    assert sorted(actual) == [(row_id, row_id % 23) for row_id in range(500)]
