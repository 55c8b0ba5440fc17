import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, median

from reelmart.llm.jobs import score_documents
from reelmart.llm.text_scores import score_texts
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    words,
)

ROWS = [*((n, generate_text(n, 15)) for n in range(8)), *EDGE_CASE_DOCUMENTS]


def get_bit_contexts(text, depth):
    """Yield each bit of the text and its end marker, with its root-to-leaf context path."""
    data = b"\xff" * depth + (text or "").encode() + b"\xfe"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index in range(8):
            yield int(bits[bit_index]), [
                (bits[:bit_index], data[pos - n : pos]) for n in range(depth + 1)
            ]


class ReferenceContextTree:
    """Reference context-tree weighting (CTW), computed bit by bit with exact fractions."""

    def __init__(self):
        self.counts = defaultdict(lambda: [0, 0])
        self.estimate, self.children, self.weighted = (
            defaultdict(lambda: 1) for _ in range(3)
        )

    def step(self, bit, path, learn):
        """Return the bit's conditional probability, updating the tree if ``learn`` is set."""
        ratio = None
        for node in reversed(path):
            counts = self.counts[node]
            kt_estimate = self.estimate[node] * Fraction(
                2 * counts[bit] + 1, 2 * sum(counts) + 2
            )
            children_prob = (
                kt_estimate if ratio is None else self.children[node] * ratio
            )
            weighted_prob = (kt_estimate + children_prob) / 2
            ratio = weighted_prob / self.weighted[node]
            if learn:
                counts[bit] += 1
                self.estimate[node], self.children[node] = kt_estimate, children_prob
                self.weighted[node] = weighted_prob
        return ratio


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 3 != 0


def sort_by_doc_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[-1]))


@pytest.mark.parametrize(("depth", "most_common"), [(2, 2**22), (4, 100)])
def test_scores_match_sequential_reference(spark, depth, most_common):
    tree = ReferenceContextTree()
    for doc_id, text in ROWS:
        for bit, path in (
            get_bit_contexts(text, depth) if is_training_doc(doc_id) else ()
        ):
            tree.step(bit, path, learn=True)
    expected = [
        (
            doc_id,
            sum(
                math.log10(tree.step(*step, learn=False))
                for step in get_bit_contexts(text, depth)
            ),
        )
        for doc_id, text in ROWS
    ]
    scored_df = score_texts(
        make_documents_df(spark, ROWS), col("doc_id") % 3 != 0, depth, most_common
    )
    actual = sort_by_doc_id(scored_df.select("doc_id", "score").collect())
    for row, (doc_id, score) in zip(actual, sort_by_doc_id(expected), strict=True):
        assert row == (doc_id, pytest.approx(score, rel=1e-8))


def test_word_scores_match_smoothed_unigram_reference(spark, like_a_cluster):
    rows = [*ROWS, (20, generate_text(20, 400_000)), (22, ("w" * 50 + " ") * 9000)]
    counts = Counter(
        t
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for t in [*words(text, True), ""]
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*words(text, lower=True), ""]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                not is_training_doc(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                score,
            )
        )
    scored_df = score_texts(
        make_documents_df(spark, rows), col("doc_id") % 3 != 0, most_common=300
    )
    actual = sort_by_doc_id(scored_df.drop("score", "bits_per_byte").collect())
    for row, expected_row in zip(actual, sort_by_doc_id(expected), strict=True):
        assert row == (*expected_row[:-1], pytest.approx(expected_row[-1], rel=1e-9))


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_rows = score_texts(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), lit(False)
    ).collect()
    assert [row.bits_per_byte for row in scored_rows] == pytest.approx(
        [8] * len(EDGE_CASE_DOCUMENTS)
    )
    assert {(row.n_known, row.train_tokens, row.base_score) for row in scored_rows} == {
        (0, 0, 0)
    }
    assert score_texts(make_documents_df(spark, []), lit(True)).collect() == []


def test_held_out_sample_median_is_below_three_bits_per_byte(spark, sample_dir):
    held_out_df = score_documents(spark, sample_dir).filter("held_out")
    assert held_out_df.agg(median("bits_per_byte")).first()[0] < 3
