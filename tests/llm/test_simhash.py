import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelmart.llm.jobs import group_near_duplicates
from reelmart.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    words,
)

ROWS = [
    *((n, generate_text(n % 10, 1500) + f" edit{n}" * (n // 20)) for n in range(60)),
    (70, generate_text(3, 1500).upper().replace("É", "é").replace("Ü", "ü")),
    (None, generate_text(4, 1500)),
    (71, generate_text(71, 400_000)),
    *EDGE_CASE_DOCUMENTS,
]


def fingerprint(text):
    tokens = words(text, lower=True)
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(fingerprints, radius=4):
    """Return connected components, linking every pair within Hamming distance ``radius``."""
    clusters = []
    for fp in set(fingerprints):
        linked = [
            c
            for c in clusters
            if any(((fp ^ other) % 2**64).bit_count() <= radius for other in c)
        ]
        clusters = [c for c in clusters if c not in linked] + [
            frozenset({fp}.union(*linked))
        ]
    return set(clusters)


@pytest.fixture(scope="module")
def expected():
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in ROWS]
    component_ids = {
        member: min(
            (n for n, fp in doc_fingerprints if fp in cluster and n is not None),
            default=None,
        )
        for cluster in brute_force_clusters(fp for _, fp in doc_fingerprints)
        for member in cluster
    }
    return [
        (doc_id, f"{fp:016x}", component_ids[fp]) for doc_id, fp in doc_fingerprints
    ]


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_every_combination_of_differing_bits(radius):
    bit_values = [1 << bit for bit in range(64)]
    uncovered = np.array(
        list(map(sum, combinations(bit_values, radius))), np.uint64
    ).view(np.int64)
    for mask in build_covering_masks(radius):
        assert (mask % 2**64).bit_count() >= 32
        uncovered = uncovered[uncovered & mask != 0]
    assert len(uncovered) == 0


def test_clusters_match_brute_force(spark, expected, tmp_path):
    make_documents_df(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    actual = group_near_duplicates(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert len({row.fingerprint for row in actual}) > len(
        {row.component_id for row in actual}
    )


def test_deduplication_keeps_one_row_per_cluster(spark, expected):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(ROWS, expected)
        if doc_id == component_id
    }
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        representatives
    )


def test_clustering_handles_long_chains_and_skewed_buckets(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("reelmart.llm.simhash._LINKS_PER_TASK", 50)
    rng, fingerprints = random.Random(4), [0]
    for _ in range(150):
        flipped_bits = rng.sample(range(63), rng.randint(3, 5))
        fingerprints.append(fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits))
    fingerprints += [-1 ^ rng.getrandbits(22) for _ in range(300)]
    df = spark.createDataFrame(
        [(fp,) for fp in set(fingerprints)], "fingerprint bigint"
    )
    rows = cluster_fingerprints(df, tile_rows=3).collect()
    clusters = {
        frozenset(fp for fp, other_id in rows if other_id == component_id)
        for _, component_id in rows
    }
    assert clusters == {
        cluster for cluster in brute_force_clusters(fingerprints) if len(cluster) > 1
    }


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark, like_a_cluster):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [(n, generate_text(n)) for n in range(9)])
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    # Expect one shuffle for the texts and one for the retained keys.
    assert plan.count("Exchange hashpartitioning(doc") == 2, plan
