"""Tests for toxicity scoring. All insults and group names are fictional."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm.documents import read_table
from reelmart.llm.jobs import score_toxicity
from reelmart.llm.toxicity import (
    FactorizationMachine,
    TrainingParams,
    drop_toxic,
    fit_toxicity_model,
    hashed_terms,
    predict_toxicity,
    train_factorization_machine,
    with_toxicity,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text

ROWS = [(n, generate_text(n) + (" Grumwit!" if n % 5 == 0 else "")) for n in range(300)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def test_pairwise_interactions_outperform_linear_model():
    # Each word is toxic with one group and harmless with the other, so no term is predictive alone.
    rng = random.Random(5)
    pairs = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(3000)]
    texts = [
        f"{'Zorbians' if group else 'Quillfolk'} {generate_text(n, 20)} {'murky' if word else 'fluffy'}"
        for n, (group, word) in enumerate(pairs)
    ]
    terms = hashed_terms(pa.array(texts))
    is_toxic = np.array([a == b for a, b in pairs])

    def evaluate_accuracy(params):
        train_features = [slots.values.to_numpy() for slots in terms[:2400]]
        model = train_factorization_machine(train_features, is_toxic[:2400], params)
        return np.mean(
            (predict_toxicity(terms[2400:], model) >= 0.5) == is_toxic[2400:]
        )

    assert (
        evaluate_accuracy(TrainingParams(rank=0)) < 0.6
        and evaluate_accuracy(TrainingParams()) > 0.97
    )


def test_prediction_matches_brute_force_pairwise_sum():
    terms = hashed_terms(pa.array(["one two threefold, TWO threescore", "four"]))
    slots = terms[0].values.to_numpy()
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(slots))
    factors = rng.normal(size=(3, len(slots)))
    interactions = sum(a @ b for a, b in combinations(factors.T, 2)) / np.sqrt(
        len(slots)
    )
    logits = np.array([-1 + weights.sum() + interactions, -1])
    scores = predict_toxicity(terms, FactorizationMachine(-1, slots, weights, factors))
    assert len(slots) == 6 and scores == pytest.approx(1 / (1 + np.exp(-logits)))


def test_drops_toxic_rows_and_keeps_edge_cases(spark):
    labels_df = make_labels_df(
        spark, [*((n, int(n % 5 == 0)) for n in range(200)), (1001, 0), (1002, None)]
    )
    toxic_suffix_doc = (400, generate_text(400, 300_000) + " grumwit")
    docs_df = make_documents_df(
        spark,
        [
            *ROWS,
            *EDGE_CASE_DOCUMENTS,
            toxic_suffix_doc,
            (401, generate_text(401, 300_000)),
        ],
    )
    filtered_df = drop_toxic(docs_df, fit_toxicity_model(docs_df, labels_df))
    assert filtered_df.columns == docs_df.columns
    expected_ids = [
        *(n for n, _ in ROWS if n % 5),
        *(n for n, _ in EDGE_CASE_DOCUMENTS),
        401,
    ]
    assert Counter(
        row.doc_id for row in filtered_df.select("doc_id").collect()
    ) == Counter(expected_ids)


def test_unseen_inflection_inherits_stem_weight():
    train_features = [
        slots.values.to_numpy()
        for slots in hashed_terms(pa.array([t for _, t in ROWS]))
    ]
    model = train_factorization_machine(
        train_features, np.arange(len(ROWS)) % 5 == 0, TrainingParams()
    )
    scores = predict_toxicity(
        hashed_terms(pa.array(["grumwit", "grumwits", "unseen"])), model
    )
    assert scores[0] > 0.95 and scores[1] > 0.4 and scores[2] < 0.01


def test_distinguishes_multiple_words_with_same_stem_from_one_repeated_word():
    def make_text(n):
        suffixes = {0: (f"a{n}", f"b{n}"), 1: (f"a{n}", f"A{n}")}.get(n % 4, ())
        return " ".join([generate_text(n), *(f"grumw{suffix}" for suffix in suffixes)])

    terms = hashed_terms(pa.array(map(make_text, range(600))))
    is_toxic = np.arange(600) % 4 == 0
    train_features = [slots.values.to_numpy() for slots in terms[:400]]
    model = train_factorization_machine(
        train_features, is_toxic[:400], TrainingParams()
    )
    assert ((predict_toxicity(terms[400:], model) >= 0.5) == is_toxic[400:]).all()


def test_texts_without_words_have_no_terms():
    assert hashed_terms(pa.array(["", " \n", "?!"])).to_pylist() == [[], [], []]


def test_sample_terms_limits_training_sample(spark):
    labels_df = make_labels_df(spark, [(n, int(n % 5 == 0)) for n, _ in ROWS])
    assert (
        len(
            fit_toxicity_model(
                make_documents_df(spark, ROWS),
                labels_df,
                TrainingParams(sample_terms=10),
            ).slots
        )
        == 0
    )


def test_handles_no_labels_and_no_documents(spark):
    model = fit_toxicity_model(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), make_labels_df(spark, [])
    )
    scored_rows = with_toxicity(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), model
    ).collect()
    assert [row.toxicity for row in scored_rows] == pytest.approx(
        [0.25] * len(EDGE_CASE_DOCUMENTS)
    )
    assert with_toxicity(make_documents_df(spark, []), model).collect() == []


def test_held_out_sample_meets_recall_and_precision_thresholds(spark, sample_dir):
    folder = sample_dir.replace("sf0.01", "sf0.1")
    predictions_df = score_toxicity(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        predictions_df.filter("held_out").select("toxic", "predicted").collect()
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )
