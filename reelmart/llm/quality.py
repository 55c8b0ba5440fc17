"""Document quality scoring with two hard rules and boosted trees over text statistics.

The trees learn thresholds and feature interactions from labels. Monotonic constraints keep them
well behaved outside the training range: more symbols or repetition can never increase a score.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmart.llm.arrays import TextItems, flatten_lists, apply_text_udf, split_words
from reelmart.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from reelmart.llm.documents import sample_labelled_docs

MAX_SAMPLE_ROWS = 20_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_WINDOW_WORDS = 5
_SYMBOL_PATTERN = "[#*$%&|<>]"
_STATISTIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_letter_words",
    "n_upper_words",
    "n_doubled_words",
)


class Feature(NamedTuple):
    """A text statistic or a ratio of two, with the direction of its monotonic constraint."""

    statistic: str
    per: str | None = None
    direction: int = 0


FEATURES = (
    Feature("n_words", direction=1),
    Feature("word_chars", "n_words"),
    Feature("n_words", "n_lines"),
    Feature("n_distinct_words", "n_words"),
    Feature("n_letter_words", "n_words", direction=1),
    Feature("n_symbols", "word_chars", direction=-1),
    Feature("n_upper_words", "n_words", direction=-1),
    Feature("n_dup_lines", "n_lines", direction=-1),
    Feature("n_repeat_words", "n_words", direction=-1),
    Feature("n_doubled_words", "n_words", direction=-1),
)


class QualityModel(NamedTuple):
    """A fitted tree ensemble and the features it was trained on."""

    features: tuple[Feature, ...]
    forest: TreeEnsemble


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
    features: tuple[Feature, ...] = FEATURES,
    boosting_params: BoostingParams = BoostingParams(),
) -> QualityModel:
    """Fit a classifier for the ``quality`` label (1 is good), joining the inputs on ``doc_id``.

    Training uses the statistics of at most ``max_sample_rows`` labelled documents, sampled by ID
    hash. Null labels are ignored; with no labels, the model accepts every document.
    """
    spark = docs_df.sparkSession
    sample_df = sample_labelled_docs(docs_df, labels_df, "quality", max_sample_rows)
    stats_col = apply_text_udf(
        spark,
        lambda texts: _to_struct_array(compute_text_statistics(texts)),
        _build_struct_schema(),
    )
    training_df = sample_df.withColumn("counts", stats_col).select(
        "draw", "label", "counts.*"
    )
    table = training_df.toArrow().sort_by("draw")
    feature_matrix = _build_feature_matrix(
        {name: table[name].to_numpy() for name in _STATISTIC_NAMES}, features
    )
    constraints = [feature.direction for feature in features]
    ensemble = fit_boosted_trees(
        feature_matrix, table["label"].to_numpy(), constraints, boosting_params
    )
    return QualityModel(features, ensemble)


def with_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality`` struct column by scoring each full ``text``, without a shuffle.

    The struct contains the counts from ``compute_text_statistics``; the model ``score`` from 0 to
    1; ``base_failed``, true if the text has under 10 words or over 20% of them in repeated 5-grams;
    and ``kept``, true if it passes both rules and scores at least ``threshold``. Null or empty text
    has no words and fails. All rows and other columns pass through; an existing ``quality`` column
    is replaced.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        stats = compute_text_statistics(texts)
        score = model.forest.probability(_build_feature_matrix(stats, model.features))
        n_words = stats["n_words"]
        n_repeat_words = stats["n_repeat_words"]
        fails_rules = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
        )
        is_accepted = ~fails_rules & (score >= threshold)
        return _to_struct_array(
            stats | {"score": score, "base_failed": fails_rules, "kept": is_accepted}
        )

    result_schema = _build_struct_schema(
        "score double", "base_failed boolean", "kept boolean"
    )
    return docs_df.withColumn(
        "quality", apply_text_udf(docs_df.sparkSession, score_batch, result_schema)
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact counts per text, splitting words on ASCII whitespace and ignoring blank lines.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts duplicates of an earlier line,
    and ``n_repeat_words`` counts words in a 5-gram that occurs more than once in the text. Letter
    words are alphabetic, upper words are uppercase, and doubled words equal the previous word.
    """

    def sum_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    def count_distinct(items: TextItems, item_ids: np.ndarray) -> np.ndarray:
        keys = np.sort(items.owners << 32 | item_ids)
        return sum_per_text(keys[np.diff(keys, prepend=-1) > 0] >> 32)

    words = split_words(texts)
    encoded = pc.dictionary_encode(words.values)
    vocab = encoded.dictionary
    word_ids = encoded.indices.to_numpy()

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return sum_per_text(
            words.owners, vocab_values.to_numpy(zero_copy_only=False)[word_ids]
        )

    lines = flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    lines = TextItems(lines.values.filter(has_word), lines.owners[has_word])
    line_ids = pc.dictionary_encode(lines.values).indices.to_numpy()
    is_doubled = (np.diff(word_ids) == 0) & (np.diff(words.owners) == 0)
    return {
        "n_words": sum_per_text(words.owners),
        "word_chars": sum_over_words(pc.utf8_length(vocab)),
        "n_symbols": sum_over_words(pc.count_substring_regex(vocab, _SYMBOL_PATTERN)),
        "n_dup_lines": sum_per_text(lines.owners) - count_distinct(lines, line_ids),
        "n_repeat_words": sum_per_text(
            words.owners[_flag_repeated_words(word_ids, words.owners)]
        ),
        "n_lines": sum_per_text(lines.owners),
        "n_distinct_words": count_distinct(words, word_ids),
        "n_letter_words": sum_over_words(pc.utf8_is_alpha(vocab)),
        "n_upper_words": sum_over_words(pc.utf8_is_upper(vocab)),
        "n_doubled_words": sum_per_text(words.owners[1:][is_doubled]),
    }


def _flag_repeated_words(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words covered by an n-gram that repeats within its text.

    N-grams are grouped by text, then refined one word at a time. Singleton groups are pruned.
    """
    starts = np.flatnonzero(
        text_indices[: 1 - _WINDOW_WORDS] == text_indices[_WINDOW_WORDS - 1 :]
    )
    group_ids = text_indices[starts]
    for offset in range(_WINDOW_WORDS):
        refined = pc.dictionary_encode(
            pa.array(group_ids << 32 | word_ids[starts + offset])
        )
        group_ids = refined.indices.to_numpy().astype(np.int64)
        is_duplicate = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_duplicate]
        group_ids = group_ids[is_duplicate]
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(_WINDOW_WORDS):
        is_covered[starts + offset] = True
    return is_covered


def _build_feature_matrix(
    stats: Mapping[str, np.ndarray], features: tuple[Feature, ...]
) -> np.ndarray:
    return np.column_stack(
        [
            stats[name] / (np.maximum(stats[denominator], 1) if denominator else 1)
            for name, denominator, _ in features
        ]
    )


def _to_struct_array(fields: Mapping[str, np.ndarray]) -> pa.StructArray:
    return pa.record_batch(dict(fields)).to_struct_array()


def _build_struct_schema(*extra_fields: str) -> str:
    return ", ".join([*(f"{name} bigint" for name in _STATISTIC_NAMES), *extra_fields])
