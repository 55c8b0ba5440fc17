import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.boosting import fit_boosted_trees
from reelmart.llm.documents import in_fold, read_table
from reelmart.llm.jobs import judge_quality
from reelmart.llm.quality import (
    fit_quality_model,
    compute_text_statistics,
    with_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    words,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FRAGMENTS = st.sampled_from(["a ", "A ", "é#\n", "\n", "\r\n"])


def base_counts(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=40), min_size=1))
def test_text_statistics_match_reference_counts(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    counts = compute_text_statistics(pa.array(texts))
    assert list(zip(*map(counts.get, BASE_METRICS))) == list(map(base_counts, texts))


def test_quality_rules_handle_edge_cases_and_boundary_values(spark, tmp_path):
    def make_unique_words(count):
        return " ".join(f"w{n}" for n in range(count))

    boundary_texts = [
        make_unique_words(9),
        make_unique_words(10),
        *(f"{make_unique_words(n)} {make_unique_words(5)}" for n in (44, 45)),
    ]
    rows = [
        *enumerate(boundary_texts),
        (9, generate_text(9, 400_000)),
        *EDGE_CASE_DOCUMENTS,
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    null_labels_df = spark.createDataFrame([(1, None)], "doc_id bigint, quality int")
    null_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    results = judge_quality(spark, str(tmp_path)).collect()
    expected = Counter((doc_id, *base_counts(text or "")) for doc_id, text in rows)
    assert Counter(row[:6] for row in results) == expected
    assert all(row.kept != row.base_failed for row in results)
    assert {row.doc_id for row in results if row.kept} == {1, 3, 9, 1006, None}
    empty_df = make_documents_df(spark, [])
    assert (
        with_quality(empty_df, fit_quality_model(empty_df, null_labels_df)).collect()
        == []
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(6)
    features = rng.normal(size=(3000, 3))
    signal = (
        features[:, 0]
        + np.sin(4 * features[:, 0])
        - features[:, 1]
        + features[:, 2] ** 2
        - 1
    )
    labels = signal + rng.normal(0, 0.3, 3000) > 0

    def get_probability_deltas(model, feature_index):
        grid = np.repeat(rng.normal(size=(50, 3)), 100, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-4, 4, 100), 50)
        return np.diff(model.probability(grid).reshape(50, 100))

    constrained = fit_boosted_trees(features[:2000], labels[:2000], [1, -1, 0])
    assert (
        get_probability_deltas(constrained, 0).min() >= -1e-12
        and get_probability_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        get_probability_deltas(fit_boosted_trees(features, labels, [0, 0, 0]), 0).min()
        < -0.05
    )
    assert (
        np.mean((constrained.probability(features[2000:]) > 0.5) == labels[2000:])
        > 0.82
    )


def test_vectorized_scoring_matches_per_tree_traversal():
    features = np.random.default_rng(7).normal(size=(400, 2))
    model = fit_boosted_trees(features, features[:, 0] * features[:, 1] > 0, [0, 0])
    for row, probability in zip(features[:20], model.probability(features)):
        log_odds = model.bias
        for node in model.roots:
            while model.left[node] != node:
                node = model.left[node] + (
                    row[model.feature[node]] > model.threshold[node]
                )
            log_odds += model.value[node]
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_model_predicts_held_out_labels_on_sample_data(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.filter(~in_fold(0, 3)))
    held_out_df = with_quality(docs_df, model).join(
        labels_df.filter(in_fold(0, 3)).withColumnRenamed("quality", "good"), "doc_id"
    )
    assert (
        held_out_df.selectExpr("avg(int((quality.score >= 0.5) = (good = 1)))").first()[
            0
        ]
        > 0.95
    )
