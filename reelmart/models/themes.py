"""Topic modelling of collected videos with probabilistic latent semantic analysis (PLSA).

Each video is a mixture of themes and each theme a distribution over words (Hofmann, 1999). Both are
stored as DataFrames, so neither the vocabulary nor the corpus has to be capped. Each
expectation-maximisation (EM) step distributes every word occurrence across the themes and
aggregates the results by video and by word.

Occurrences far outnumber videos and words, so a step avoids shuffling them: each video is shuffled
as one row, and the most frequent words are joined with a broadcast of bounded size. All other words
use a shuffle join.
"""

import math
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    ln,
    posexplode,
    sort_array,
    struct,
)

from reelmart.functions.text import words
from reelmart.operators.joins import lookup_join, hint_shuffle_join, union_by_name
from reelmart.operators.ordering import with_row_number
from reelmart.operators.picking import top_n_per_key
from reelmart.session import materialize
from reelmart.sources.inputs import Inputs

# Additive smoothing per video and per word, so that no theme gets zero probability.
_VIDEO_PRIOR = 0.1
_WORD_PRIOR = 0.01
# The fit has converged once a step gains less log likelihood than this per weighted word.
_TOLERANCE = 0.005
_WORDS_PER_LABEL = 8
# Maximum number of word-theme probabilities broadcast per EM step (16 MB).
_BROADCAST_RATES = 2**21


def discover_video_themes(
    spark: SparkSession, data_dir: str, themes: int = 12
) -> DataFrame:
    """Return each video's ``share`` of every theme, with the theme's most distinctive words.

    Titles, descriptions and tags are weighted equally, and words used by most videos are
    down-weighted. A theme whose words appear in no topic indicates a gap in the topic list. A
    video's shares sum to 1, and are uniform if it has no word in common with another video.
    """
    text_cols = ("video_title", "video_description", "tags")
    videos = Inputs(spark, data_dir).latest_videos(*text_cols)
    # Deduplicate words per video, or a name repeated in title, text and tags would become a theme.
    distinct_words = array_distinct(words(*text_cols)).alias("words")
    documents = materialize(videos.select("video_id", distinct_words))
    parts = [f"theme_{theme_no}" for theme_no in range(1, themes + 1)]
    fitted = _fit_topic_model(documents, parts)

    video_weights = documents.select("video_id").join(
        hint_shuffle_join(fitted), "video_id", "left"
    )
    shares = video_weights.select(
        "video_id",
        posexplode(array(*_compute_theme_shares(parts))).alias("index", "share"),
    )
    label = get(lit(_build_theme_labels(fitted, parts)), "index").alias("theme_words")
    return shares.select(
        "video_id", (col("index") + 1).alias("theme_no"), "share", label
    )


def _fit_topic_model(documents: DataFrame, parts: list[str]) -> DataFrame:
    """Fit the model and return the theme weights per ``video_id`` and per ``word``.

    ``parts`` holds the names of the weight columns, one per theme.
    """
    occurrences = documents.select("video_id", explode("words").alias("word"))
    # Inverse document frequency, discounting a video's own occurrence, which links it to no other.
    doc_freq = count("*")
    idf = ln((documents.count() + 1) / doc_freq) * (doc_freq - 1) / doc_freq
    idf_weights = materialize(
        occurrences.groupBy("word").agg(idf.alias("weight"), doc_freq.alias("users"))
    )
    # Drop zero-weight words, which contribute nothing to any sum.
    ranked = with_row_number(
        idf_weights.filter("weight > 0"), [], [desc("users"), "word"]
    )
    word_no = col("position").cast("int").alias("word_no")
    vocabulary = materialize(ranked.select("word", word_no, "weight"))
    words_by_video = lookup_join(
        occurrences, hint_shuffle_join(vocabulary), ["word"]
    ).groupBy("video_id")
    bags = materialize(
        words_by_video.agg(sort_array(collect_list("word_no")).alias("word_nos"))
    )
    em_step = partial(_run_em_step, bags, vocabulary.count(), parts)

    seeds = _select_seed_words(documents, idf_weights, parts)
    seed_flags = [array_contains("words", seed).cast("int") for seed in seeds]
    initial_weights = documents.select(
        "video_id",
        *(flag.alias(theme_col) for flag, theme_col in zip(seed_flags, parts)),
    )
    fitted, totals = em_step(
        initial_weights, vocabulary.withColumn("rates", lit([1.0] * len(parts)))
    )
    smoothing = _WORD_PRIOR * idf_weights.count()
    prev_likelihood = -math.inf
    while totals.likelihood is not None:
        word_probs = [
            (col(theme_col) + _WORD_PRIOR) / (totals[theme_col] + smoothing)
            for theme_col in parts
        ]
        fitted, totals = em_step(fitted, fitted.withColumn("rates", array(*word_probs)))
        if totals.likelihood < prev_likelihood + _TOLERANCE:
            break
        prev_likelihood = totals.likelihood
    word_weights = fitted.join(hint_shuffle_join(vocabulary), "word_no").select(
        "word", *parts
    )
    return union_by_name(
        [fitted.dropna(subset="video_id").select("video_id", *parts), word_weights]
    )


def _run_em_step(
    bags: DataFrame,
    word_count: int,
    parts: list[str],
    of_videos: DataFrame,
    of_words: DataFrame,
) -> tuple[DataFrame, Row]:
    """Run one EM step.

    Returns the updated theme weights per ``video_id`` and per ``word_no``, and a row with each
    theme's total weight and the log likelihood per weighted word.
    """
    mixtures = of_videos.select(
        "video_id", array(*_compute_theme_shares(parts)).alias("mix")
    )
    occurrences = bags.join(hint_shuffle_join(mixtures), "video_id").select(
        "video_id", "mix", explode("word_nos").alias("word_no")
    )
    word_probs = of_words.select("word_no", "weight", "rates")
    max_broadcast_words = _BROADCAST_RATES // len(parts)
    is_frequent = col("word_no") <= max_broadcast_words
    joined = occurrences.join(broadcast(word_probs.filter(is_frequent)), "word_no")
    if word_count > max_broadcast_words:
        joined = union_by_name(
            [
                joined,
                lookup_join(
                    occurrences.filter(~is_frequent),
                    hint_shuffle_join(word_probs),
                    ["word_no"],
                ),
            ]
        )

    joint_probs = {
        theme_col: expr(f"mix[{index}] * rates[{index}]")
        for index, theme_col in enumerate(parts)
    }
    scored = joined.withColumns(joint_probs).withColumn(
        "chance", reduce(add, map(col, parts))
    )
    expected_counts = [
        expr(f"sum(weight * {theme_col} / chance) AS {theme_col}")
        for theme_col in parts
    ]
    likelihood = expr("sum(weight * ln(chance)) AS likelihood")
    # Aggregate videos separately to reuse the partitioning from the join.
    by_video = scored.groupBy("video_id").agg(*expected_counts)
    by_word = scored.groupBy("word_no", "weight").agg(*expected_counts, likelihood)
    fitted = materialize(union_by_name([by_video, by_word]))
    totals = fitted.dropna(subset="word_no").agg(
        *(F.sum(theme_col).alias(theme_col) for theme_col in parts),
        expr(f"try_divide(sum(likelihood), sum({' + '.join(parts)})) AS likelihood"),
    )
    return fitted, totals.first()


def _compute_theme_shares(parts: list[str]) -> list[Column]:
    """Return expressions that smooth a video's theme weights and normalise them to sum to 1."""
    smoothed = [f"(coalesce({theme_col}, 0) + {_VIDEO_PRIOR}d)" for theme_col in parts]
    return [expr(f"{weight} / ({' + '.join(smoothed)})") for weight in smoothed]


def _select_seed_words(
    documents: DataFrame, idf_weights: DataFrame, parts: list[str]
) -> list[str]:
    """Select a seed word per theme: the top-scoring word in videos that contain no earlier seed."""
    seeds: list[str] = []
    for _ in parts:
        word_counts = (
            documents.select(explode("words").alias("word")).groupBy("word").count()
        )
        score = struct(F.round(col("count") * col("weight") ** 2, 6), "word")
        weighted = word_counts.join(hint_shuffle_join(idf_weights), "word")
        seeds.append(weighted.agg(F.max(score)["word"]).first()[0] or "")
        documents = documents.filter(~array_contains("words", seeds[-1]))
    return seeds


def _build_theme_labels(fitted: DataFrame, parts: list[str]) -> list[str]:
    """Label each theme with its top words, ranked by their weight in it and exclusivity to it."""
    total_weight = reduce(add, map(col, parts)).alias("in_all")
    word_weights = fitted.dropna(subset="word").select(
        "word", total_weight, posexplode(array(*parts)).alias("index", "in_theme")
    )
    relevance = F.round(col("in_theme") ** 2 / col("in_all"), 6)
    order = [relevance.desc(), "word"]
    top_words = top_n_per_key(
        word_weights.filter("in_all > 0"), ["index"], order, _WORDS_PER_LABEL, "rank"
    )
    label_rows = sorted(top_words.select("index", "rank", "word").collect())
    return [
        ", ".join(word for theme_index, _, word in label_rows if theme_index == index)
        for index in range(len(parts))
    ]
