"""Changes in each topic's search results across runs.

The per-pair arrays and per-topic windows hold one entry per run, so large topics do not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    get,
    lag,
    max_by,
    posexplode,
    row_number,
    sort_array,
    when,
)

from reelmart.operators.joins import lookup_join
from reelmart.sources.inputs import Inputs

_TOPIC_VIDEO_KEY = ("query_text", "video_id")


def topic_result_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos that entered, left, stayed in and returned to each topic's results per run.

    Each run is compared with the previous run in which the topic had results. Low churn means that
    a topic is searched more often than necessary.
    """
    counts_by_last_seen_df = (
        Inputs(spark, data_dir)
        .staged_pairs.groupBy(*_TOPIC_VIDEO_KEY)
        .agg(sort_array(collect_set("batch_id")).alias("runs"))
        .select("query_text", "runs", posexplode("runs").alias("index", "batch_id"))
        .groupBy(
            "query_text", "batch_id", get("runs", col("index") - 1).alias("last_seen")
        )
        .agg(count("*").alias("videos"))
    )
    run_stats_df = counts_by_last_seen_df.groupBy("query_text", "batch_id").agg(
        F.sum("videos").alias("size"),
        F.sum(when(col("last_seen").isNotNull(), col("videos")).otherwise(0)).alias(
            "known"
        ),
        F.max("last_seen").alias("newest_last_seen"),
        max_by("videos", "last_seen").alias("seen_then"),
    )

    topic_window = Window.partitionBy("query_text").orderBy("batch_id")
    previous_batch = lag("batch_id").over(topic_window)
    retained_count = when(
        col("newest_last_seen") == previous_batch, col("seen_then")
    ).otherwise(0)
    return run_stats_df.select(
        "query_text",
        "batch_id",
        previous_batch.alias("previous_batch_id"),
        (col("size") - retained_count).alias("videos_entered"),
        (lag("size", default=0).over(topic_window) - retained_count).alias(
            "videos_left"
        ),
        retained_count.alias("videos_stayed"),
        (col("known") - retained_count).alias("videos_returned"),
    )


def hit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaks of consecutive logged runs in which a video appeared in a topic's results.

    This separates persistent results from transient ones. ``current_streak`` is 0 unless the video
    appeared in the latest logged run.
    """
    inputs = Inputs(spark, data_dir)
    # The unpartitioned window is safe because the run log has only one row per run.
    runs_ago = row_number().over(Window.orderBy(desc("batch_id"))) - 1
    runs_df = inputs.run_log.select("batch_id", runs_ago.alias("runs_ago"))
    pairs_df = (
        lookup_join(inputs.staged_pairs, runs_df, ["batch_id"])
        .groupBy(*_TOPIC_VIDEO_KEY)
        .agg(sort_array(collect_set("runs_ago")).alias("held"))
    )
    # Gaps and islands: the number of later runs that a pair missed is constant within a streak.
    streaks_df = (
        pairs_df.select(
            *_TOPIC_VIDEO_KEY, posexplode("held").alias("index", "runs_ago")
        )
        .groupBy(*_TOPIC_VIDEO_KEY, (col("runs_ago") - col("index")).alias("missed"))
        .agg(count("*").alias("runs"))
    )
    return streaks_df.groupBy(*_TOPIC_VIDEO_KEY).agg(
        F.sum("runs").alias("run_count"),
        count("*").alias("streak_count"),
        F.max("runs").alias("longest_streak"),
        F.max(when(col("missed") == 0, col("runs")).otherwise(0)).alias(
            "current_streak"
        ),
    )
