"""Reports on the effectiveness of search topics, each of which costs one API request per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    min_by,
    regexp_replace,
    struct,
    trim,
    unix_seconds,
    when,
)

from reelmart.functions.times import SECONDS_PER_DAY
from reelmart.operators.joins import lookup_join
from reelmart.operators.median import exact_median
from reelmart.session import materialize
from reelmart.sources.inputs import Inputs


def topic_search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listed topic's total, discovered and exclusive videos, with its last discovery run.

    A video is discovered by a topic if no other topic returned it in an earlier run, and exclusive
    to it if no other topic ever returned it.
    """
    inputs = Inputs(spark, data_dir)
    first_hits = inputs.staged_pairs.groupBy("query_text", "video_id")
    first_hits = first_hits.agg(F.min("batch_id").alias("batch_id"))
    videos = first_hits.groupBy("video_id").agg(
        F.min("batch_id").alias("earliest"), count("*").alias("finders")
    )
    is_discovery = col("batch_id") == col("earliest")
    by_topic = lookup_join(first_hits, videos, ["video_id"]).groupBy("query_text")
    count_exprs = {
        "video_count": count("*"),
        "discovered_videos": count_if(is_discovery),
        "exclusive_videos": count_if(col("finders") == 1),
    }
    topic_stats = by_topic.agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max(when(is_discovery, col("batch_id"))).alias("last_discovery_batch_id"),
    )
    return inputs.topics.join(topic_stats, "query_text", "left").fillna(
        0, list(count_exprs)
    )


def topic_discovery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per topic, the lag from a video's publication to its first hit in a logged run.

    A topic that mostly returns old videos does not need to be searched daily.
    """
    inputs = Inputs(spark, data_dir)
    first_hits = inputs.in_logged_runs(inputs.staged_pairs).groupBy(
        "query_text", "video_id"
    )
    first_hits = first_hits.agg(F.min("start_date").alias("found_at"))
    videos = inputs.first_videos("published_at").dropna()
    lag = (unix_seconds("found_at") - unix_seconds("published_at")).alias("lag")
    lags = materialize(
        lookup_join(first_hits, videos, ["video_id"]).select("query_text", lag)
    )
    topic_counts = lags.groupBy("query_text").agg(
        count("*").alias("video_count"),
        count_if(col("lag") <= SECONDS_PER_DAY).alias("found_within_a_day"),
    )
    medians = exact_median(lags, ["query_text"], "lag")
    return topic_counts.join(medians, "query_text").select(
        *topic_counts.columns, col("median").alias("median_lag_seconds")
    )


def topic_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed topics that differ from another only in case, spacing or Unicode form.

    Each variant is searched and stored as a separate topic. ``preferred_text`` is the variant that
    returned the most videos.
    """
    inputs = Inputs(spark, data_dir)
    video_counts = (
        inputs.distinct_pairs()
        .groupBy("query_text")
        .agg(count("*").alias("video_count"))
    )
    normalized_text = collate(
        trim(regexp_replace("query_text", " +", " ")), "UNICODE_CI"
    )
    topics = inputs.topics.join(video_counts, "query_text", "left").fillna(0)
    normalized_topics = topics.withColumn("wording", normalized_text)
    variants = normalized_topics.groupBy("wording").agg(
        min_by("query_text", struct(-col("video_count"), "query_text")).alias(
            "preferred"
        ),
        count("*").alias("spellings"),
    )
    return normalized_topics.join(
        variants.filter(col("spellings") > 1), "wording"
    ).select(*topics.columns, col("preferred").alias("preferred_text"), "spellings")
