from collections import Counter

import numpy as np
import pytest

from reelmart.llm.jobs import search_embeddings
from reelmart.llm.norm_buckets import NO_SCORE, find_top_k_products
from reelmart.llm.retrieval import quantize_embeddings, top_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.tables import assert_matches_reference_sql, collect_sorted_rows


def generate_vectors(seed, num_vectors, dimensions, sigma):
    rng = np.random.default_rng(seed)
    scales = 50 * rng.lognormal(0, sigma, (num_vectors, 1))
    return np.floor(rng.normal(size=(num_vectors, dimensions)) * scales).astype(
        np.int64
    )


def table(spark, rows):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    )
    return quantize_embeddings(
        with_conflicting_columns(embeddings_df.coalesce(2)), scale=1
    )


@pytest.mark.parametrize(
    ("vectors", "strategies"),
    [
        (generate_vectors(1, 4000, 3, 0.1), {"coordinate", "length", "skipped"}),
        (generate_vectors(2, 2000, 40, 1.0), {"length", "skipped"}),
        (generate_vectors(3, 3000, 2, 0.5) // 40, {"length"}),
        (-np.abs(generate_vectors(4, 500, 4, 0.5)), {"length"}),
        (generate_vectors(5, 500, 3, 0.0) + 2**29, {"length"}),
    ],
)
def test_pruning_preserves_exact_top_k(vectors, strategies):
    queries = np.vstack([vectors[:300], np.abs(vectors[:300]), 0 * vectors[:1]])
    strategy_counts = Counter()
    _, indices, scores = find_top_k_products(
        queries, np.full(len(queries), NO_SCORE), vectors, 5, strategy_counts
    )
    products = queries @ vectors.T
    expected_indices = np.argsort(-products, axis=1, kind="stable")[:, :5]
    assert np.array_equal(indices, expected_indices.ravel())
    assert np.array_equal(
        scores, np.take_along_axis(products, expected_indices, axis=1).ravel()
    )
    assert strategies <= set(+strategy_counts)


def test_sharded_search_matches_brute_force_on_skewed_data(spark, like_a_cluster):
    vectors = generate_vectors(6, 600, 6, 0.7)
    vectors[::3], vectors[10] = 2 * vectors[0], 0
    vectors_df = table(
        spark, [(n, vector.astype(float).tolist()) for n, vector in enumerate(vectors)]
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 7, block_rows=50
    )
    expected = []
    for query_id in range(0, 600, 5):
        scores = vectors @ vectors[query_id]
        top_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:7]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    assert collect_sorted_rows(result_df) == expected


def test_handles_edge_case_vectors_and_empty_input(spark):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")], [1e30]]
    rows = [
        (0, [1.5, -0.5]),
        (1, [2.0]),
        (1, [2.0]),
        (2, []),
        (3, [0.0, 5.0, 9.0]),
        (None, [9.0]),
    ]
    vectors_df = table(spark, [*rows, *enumerate(invalid_vectors, 10)])
    result_df = top_inner_products(
        vectors_df.filter("vec_id IN (0, 10)"), vectors_df, 20
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 1, 2), (0, 2, 2, 0), (0, 3, 3, -5)]
    assert top_inner_products(vectors_df, table(spark, []), 3).collect() == []
    assert top_inner_products(table(spark, []), vectors_df, 3).collect() == []


def test_search_matches_reference_sql_on_sample_data(spark, sample_dir):
    result_df = search_embeddings(spark, sample_dir)
    assert_matches_reference_sql(result_df, sample_dir, "highest_inner_products")
