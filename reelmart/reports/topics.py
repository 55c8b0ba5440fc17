"""Performance reports per search topic, based on each video's latest record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    min_by,
    struct,
    when,
    zeroifnull,
)

from reelmart.functions.expressions import total
from reelmart.operators.joins import lookup_join
from reelmart.operators.median import exact_median
from reelmart.operators.picking import top_n_per_key
from reelmart.session import materialize
from reelmart.sources.inputs import Inputs

# Medium-length videos are 4 to 20 minutes long, inclusive.
_MEDIUM_DURATION_RANGE_SECONDS = (240, 1200)


def topic_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate video, channel and view counts by topic.

    ``shared_views`` splits a video's views evenly among its topics, so it is additive across topics.
    """
    inputs = Inputs(spark, data_dir)
    pairs = inputs.distinct_pairs()
    videos = (
        pairs.groupBy("video_id")
        .agg(F.count("*").alias("topics"))
        .join(inputs.latest_videos("channel_id", "viewcount"), "video_id", "left")
    )
    hits = materialize(lookup_join(pairs, videos, ["video_id"]).drop("video_id"))
    totals = hits.groupBy("query_text").agg(
        F.count("*").alias("video_count"),
        count_if(col("channel_id").isNull()).alias("without_details"),
        count_distinct("channel_id").alias("channel_count"),
        total("viewcount").alias("total_views"),
        total(col("viewcount") / col("topics")).alias("shared_views"),
    )
    medians = exact_median(hits, ["query_text"], "viewcount")
    return totals.join(medians, "query_text", "left").select(
        *totals.columns, col("median").alias("median_views")
    )


def top_videos_per_topic(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """The most viewed videos ever found for each topic, with their titles and channels.

    Views and titles are as last seen. Videos without a view count are left out, and ids break ties.
    """
    inputs = Inputs(spark, data_dir)
    videos = inputs.latest_videos("video_title", "channel_id", "viewcount")
    hits = lookup_join(
        inputs.distinct_pairs(), videos.dropna(subset="viewcount"), ["video_id"]
    )
    top_videos = top_n_per_key(
        hits, ["query_text"], [desc("viewcount"), "video_id"], count, "view_rank"
    )
    return lookup_join(
        top_videos, inputs.latest_channels("channel_title"), ["channel_id"], "left"
    ).select(
        "query_text",
        "view_rank",
        "video_id",
        "video_title",
        "channel_id",
        "channel_title",
        "viewcount",
    )


def topic_channel_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top channel by search appearances and its Herfindahl-Hirschman index.

    A video is counted once per run that returned it. ``concentration`` is the sum of squared
    channel shares; a value near 1 means that a single channel dominates the results.
    """
    inputs = Inputs(spark, data_dir)
    pairs = inputs.staged_pairs.groupBy("query_text", "video_id").agg(
        count_distinct("batch_id").alias("runs")
    )
    channels = (
        lookup_join(pairs, inputs.latest_videos("channel_id"), ["video_id"])
        .groupBy("query_text", "channel_id")
        .agg(F.sum("runs").alias("won"))
    )
    appearances = col("won")
    return channels.groupBy("query_text").agg(
        F.sum(appearances).alias("appearances"),
        F.count("*").alias("channel_count"),
        min_by("channel_id", struct(-appearances, "channel_id")).alias(
            "leader_channel_id"
        ),
        (F.max(appearances) / F.sum(appearances)).alias("leader_share"),
        (F.sum(appearances**2) / F.sum(appearances) ** 2).alias("concentration"),
    )


def duration_band_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes plus comments per view for each topic's short, medium and long videos.

    Medium is 4 to 20 minutes. Each rate is a ratio of the band's totals, so low-view videos cannot
    skew it, and is null for an empty band.
    """
    inputs = Inputs(spark, data_dir)
    videos = (
        inputs.latest_videos("video_duration", "viewcount", "likecount", "commentcount")
        .dropna(subset=["video_duration", "likecount"])
        .filter(col("viewcount") > 0)
        .withColumn("reactions", col("likecount") + zeroifnull("commentcount"))
    )
    duration, (medium_min, medium_max) = (
        col("video_duration"),
        _MEDIUM_DURATION_RANGE_SECONDS,
    )
    bands = {
        "short": duration < medium_min,
        "medium": duration.between(medium_min, medium_max),
        "long": duration > medium_max,
    }

    def engagement_rate(in_band: Column) -> Column:
        reactions, views = (
            col(name).cast("double") for name in ("reactions", "viewcount")
        )
        return F.sum(when(in_band, reactions)) / F.sum(when(in_band, views))

    return (
        lookup_join(inputs.distinct_pairs(), videos, ["video_id"])
        .groupBy("query_text")
        .agg(
            *(
                count_if(in_band).alias(f"{band}_videos")
                for band, in_band in bands.items()
            ),
            *(
                engagement_rate(in_band).alias(f"{band}_engagement")
                for band, in_band in bands.items()
            ),
        )
    )
