"""Predict a video's audio language from its title and description."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    concat_ws,
    count,
    count_if,
    explode_outer,
    isnotnull,
    lit,
    ln,
    log1p,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    when,
)

from reelmart.functions.expressions import total
from reelmart.functions.text import words
from reelmart.operators.joins import lookup_join
from reelmart.schemas import LANGUAGE_COLUMN
from reelmart.session import materialize
from reelmart.sources.inputs import Inputs

_LANGUAGE_TAG_PATTERN = r"\A([A-Za-z]{2})(-|\z)"
# Thai, Lao, Khmer, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = r"([\u0E00-\u0EFF\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF])"
# Additive smoothing: the pseudocount added per class for each word of a nominal vocabulary.
_SMOOTHING = 0.05
_NOMINAL_VOCABULARY_SIZE = 20_000


def predict_missing_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's declared two-letter language code, if any, and its predicted language.

    Predictions are leave-one-out, so comparing the two columns measures the model's accuracy.
    """
    videos_df = Inputs(spark, data_dir).latest_videos(
        "video_title", "video_description", LANGUAGE_COLUMN
    )
    declared_language = lower(
        nullif(regexp_extract(LANGUAGE_COLUMN, _LANGUAGE_TAG_PATTERN, 1), lit(""))
    )
    text = regexp_replace(
        concat_ws(" ", "video_title", "video_description"),
        _UNSPACED_SCRIPT_PATTERN,
        " $1 ",
    )
    docs_df = videos_df.select(
        "video_id", declared_language, array_distinct(words(text))
    )
    predictions_df = leave_one_out_bayes(
        materialize(docs_df.toDF("id", "label", "words"))
    )
    return predictions_df.toDF("video_id", "declared_language", "predicted_language")


def leave_one_out_bayes(docs_df: DataFrame) -> DataFrame:
    """Classify each ``id, label, words`` row with naive Bayes trained on all other labelled rows.

    The model is a distributed table of counts per label and word, so it can be any size. Each row
    is held out by subtracting its own counts. The label column must have low cardinality.
    Returns ``id, label, prediction``; the prediction is null if no other row has a label.
    """
    labelled_df = docs_df.dropna(subset="label")
    class_stats_df = labelled_df.groupBy("label").agg(count("*"), F.sum(size("words")))
    class_stats = sorted(class_stats_df.collect())
    if not class_stats:
        return docs_df.select("id", "label", col("label").alias("prediction"))

    occurrences_df = docs_df.select(
        "id", "label", size("words").alias("size"), explode_outer("words").alias("word")
    )
    counts_by_class = array(
        *(count_if(col("label") == label) for label, _, _ in class_stats)
    )
    grouped_by_word = occurrences_df.dropna(subset="label").groupBy("word")
    model_df = grouped_by_word.agg(
        counts_by_class.alias("uses"), count("*").alias("all_uses")
    )
    known_word_count = count_if(col("all_uses") > isnotnull("label").cast("int"))

    candidates = []
    for index, (label, doc_count, word_count) in enumerate(class_stats):
        is_own_class = col("label").eqNullSafe(label).cast("int")
        log_count_sum = total(log1p((col("uses")[index] - is_own_class) / _SMOOTHING))
        log_normalizer = ln(
            (word_count - is_own_class * col("size")) / _SMOOTHING
            + _NOMINAL_VOCABULARY_SIZE
        )
        score = F.round(
            ln(doc_count - is_own_class)
            + log_count_sum
            - known_word_count * log_normalizer,
            9,
        )
        candidates.append(
            when(doc_count > is_own_class, struct(score, lit(label).alias("label")))
        )
    return (
        lookup_join(occurrences_df, model_df, ["word"], "left")
        .groupBy("id", "label", "size")
        .agg(array_max(array(*candidates))["label"].alias("prediction"))
        .drop("size")
    )
