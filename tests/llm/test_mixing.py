import math
from collections import Counter

import numpy as np
import pytest

from reelmart.llm.mixing import compute_sampling_rates, resample_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' END AS source"
    )
    return spark.range(20_000, numPartitions=3).selectExpr(
        "id AS doc_id", "'abc' AS text", source_expr
    )


def make_rates_df(spark, *rows):
    return spark.createDataFrame(list(rows), "source string, rate double")


def test_mixture_matches_target_weights_and_size(docs):
    weights = {"web": 2, "books": 1, None: 1, "absent": 9}
    mixed_df = resample_documents(docs, compute_sampling_rates(docs, weights, epochs=2))
    counts_by_source = dict(mixed_df.groupBy("source").count().collect())
    assert counts_by_source == pytest.approx(
        {"web": 20_000, "books": 10_000, None: 10_000}, rel=0.04
    )


def test_default_shares_are_proportional_to_sqrt_of_source_size(docs):
    shares = {row.source: row.share for row in compute_sampling_rates(docs).collect()}
    assert shares["web"] / shares[None] == pytest.approx(4)
    assert sum(shares.values()) == pytest.approx(1)


def test_copy_counts_are_poisson_distributed(spark, docs):
    doc_ids = resample_documents(
        docs, make_rates_df(spark, ("web", 1.5), ("books", 0.0))
    ).toArrow()["doc_id"]
    copy_counts = np.bincount(doc_ids, minlength=16_000)
    assert len(copy_counts) == 16_000
    for count, frequency in enumerate(np.bincount(copy_counts)[:6] / len(copy_counts)):
        expected = math.exp(-1.5) * 1.5**count / math.factorial(count)
        assert frequency == pytest.approx(expected, abs=0.012)


def test_resampling_handles_large_rate_despite_exp_underflow(spark, docs):
    mixed = resample_documents(
        docs.filter("doc_id < 100"), make_rates_df(spark, ("web", 2000.0))
    ).toArrow()
    copy_counts = np.bincount(mixed["doc_id"])
    assert (
        copy_counts.mean() == pytest.approx(2000, rel=0.01)
        and 1200 < copy_counts.var() < 3000
    )
    assert len(set(zip(mixed["doc_id"].to_numpy(), mixed["copy"].to_numpy()))) == len(
        mixed
    )


def test_output_order_is_random_and_depends_only_on_seed(docs, like_a_cluster):
    def collect_resampled_ids(df, seed):
        return (
            resample_documents(df, compute_sampling_rates(docs), seed)
            .toArrow()["doc_id"]
            .to_pylist()
        )

    doc_ids = collect_resampled_ids(docs, 0)
    assert abs(np.corrcoef(doc_ids, np.arange(len(doc_ids)))[0, 1]) < 0.03
    assert np.count_nonzero(np.diff(doc_ids) == 0) < 10
    assert (
        doc_ids
        == collect_resampled_ids(docs.repartition(5), 0)
        != collect_resampled_ids(docs, 1)
    )


def test_edge_case_rows_are_copied_unchanged(spark):
    edge_case_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (7, "long " * 200_000)]
    )
    edge_case_df = edge_case_df.selectExpr(
        "*", "string(NULL) AS source", "'old' AS copy"
    )
    mixed_df = resample_documents(
        edge_case_df, compute_sampling_rates(edge_case_df, epochs=15)
    )
    assert mixed_df.columns == [*edge_case_df.columns, "shuffle_key"]
    first_copies_df = mixed_df.filter("copy = 0").drop("copy", "shuffle_key")
    assert Counter(first_copies_df.collect()) == Counter(
        edge_case_df.drop("copy").collect()
    )


def test_accepts_empty_input_and_rejects_invalid_weights(docs):
    empty_df = with_conflicting_columns(docs.limit(0))
    assert (
        resample_documents(empty_df, compute_sampling_rates(empty_df)).collect() == []
    )
    for weights in ({"web": -1}, {"absent": 1}, {}):
        with pytest.raises(ValueError, match="weight"):
            compute_sampling_rates(docs, weights)
