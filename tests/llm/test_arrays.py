import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.arrays import (
    get_utf8_buffers,
    apply_text_udf,
    iter_chunk_slices,
    rebatch_by_key,
    split_words,
)
from reelmart.llm.documents import sample_labelled_docs
from tests.llm.corpus import make_documents_df, words


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85 aé", max_size=8), max_size=6))
def test_words_and_utf8_buffers_preserve_row_boundaries_in_sliced_array(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    actual = split_words(sliced)
    expected = [(i, word) for i, text in enumerate(texts) for word in words(text)]
    assert list(zip(actual.owners, actual.values.to_pylist())) == expected
    data, offsets = get_utf8_buffers(sliced)
    assert [
        text_bytes.tobytes().decode() for text_bytes in np.split(data, offsets)[1:-1]
    ] == texts


def test_chunking_preserves_all_texts():
    texts = pa.array(
        ["x" * size for size in (5_000_000, 0, 10, 1_500_000, 1_500_000, 3)]
    )
    chunks = [texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts)]
    assert len(chunks) > 1 and pa.concat_arrays(chunks) == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatch_keeps_each_key_in_one_batch(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


def test_text_udf_replaces_nulls_and_invalid_utf8(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    texts_df = spark.sql("SELECT explode(array(string(X'41FF42'), NULL)) AS text")
    lowercase_df = texts_df.select(apply_text_udf(spark, pc.utf8_lower, "string"))
    assert lowercase_df.collect() == [("a\ufffdb",), ("",)]


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, [(n % 50, f"text {n % 50}") for n in range(100)])
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(40)] * 2 + [(45, None), (None, 1)],
        "doc_id bigint, toxic int",
    )
    sample = sorted(sample_labelled_docs(docs_df, labels_df, "toxic", 10).collect())
    assert len(sample) == 10
    assert sample == sorted(
        sample_labelled_docs(docs_df, labels_df.repartition(3), "toxic", 10).collect()
    )
    assert sample_labelled_docs(docs_df, labels_df, "toxic", 100).count() == 40
