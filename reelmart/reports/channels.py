"""Channel performance and upload cadence reports, based on each video's latest record."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    greatest,
    lag,
    lit,
    try_divide,
    unix_seconds,
)

from reelmart.functions.expressions import total
from reelmart.functions.times import SECONDS_PER_WEEK
from reelmart.operators.joins import lookup_join, union_by_name
from reelmart.operators.median import exact_median
from reelmart.operators.ordering import with_running_totals
from reelmart.session import materialize
from reelmart.sources.inputs import Inputs


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all channels by total video views, with their cumulative share of all views.

    The share shows how concentrated views are among the top channels. Tied channels get the same
    rank and cumulative share.
    """
    inputs = Inputs(spark, data_dir)
    channels = materialize(
        inputs.latest_videos("channel_id", "viewcount")
        .groupBy("channel_id")
        .agg(count("*").alias("video_count"), total("viewcount").alias("total_views"))
    )
    # Sum as double: the grand total may overflow bigint and is only used to compute shares.
    views_sum = F.sum(col("total_views").cast("double")).alias("views")
    tie_groups = channels.groupBy("total_views").agg(
        count("*").alias("channels"), views_sum
    )
    grand_total = channels.agg(views_sum).scalar()
    ranks = with_running_totals(
        tie_groups, [], [desc("total_views")], ["channels", "views"]
    ).select(
        "total_views",
        (col("channels_before") + 1).alias("view_rank"),
        try_divide(col("views_before") + col("views"), grand_total).alias(
            "cumulative_share"
        ),
    )
    ranked = lookup_join(channels, ranks, ["total_views"])
    return ranked.join(
        inputs.latest_channels("subscriber_count"), "channel_id", "left"
    ).select(*channels.columns, "view_rank", "cumulative_share", "subscriber_count")


def breakout_videos(
    spark: SparkSession, data_dir: str, factor: float = 10, min_videos: int = 5
) -> DataFrame:
    """Return videos with at least ``factor`` times their channel's median views.

    Using each channel's own median detects outliers in both small and large channels. Channels
    need a positive median and at least ``min_videos`` videos with a view count.
    """
    videos = Inputs(spark, data_dir).latest_videos("channel_id", "viewcount")
    channel_medians = exact_median(videos, ["channel_id"], "viewcount").filter(
        (col("value_count") >= min_videos) & (col("median") > 0)
    )
    return (
        lookup_join(videos, channel_medians, ["channel_id"])
        .filter(col("viewcount") >= factor * col("median"))
        .select(
            "video_id",
            "channel_id",
            "viewcount",
            col("median").alias("channel_median"),
            (col("viewcount") / col("median")).alias("times_median"),
        )
    )


def channel_upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's median and longest upload gap and its peak seven-day upload count.

    Uploads are aggregated to one row per second and partitioned by channel and week, which bounds
    the window partition size regardless of how many videos a channel has.
    """
    epoch_second = unix_seconds("published_at")
    uploads = materialize(
        Inputs(spark, data_dir)
        .latest_videos("channel_id", "published_at")
        .dropna(subset="published_at")
        .groupBy("channel_id", epoch_second.alias("second"))
        .agg(count("*").alias("videos"))
        .withColumn("week", floor(col("second") / SECONDS_PER_WEEK))
    )
    gaps = materialize(_compute_upload_gaps(uploads))
    longest_gaps = gaps.groupBy("channel_id").agg(
        F.max("gap").alias("longest_gap_seconds")
    )
    return (
        exact_median(gaps, ["channel_id"], "gap", weight="copies")
        .join(longest_gaps, "channel_id")
        .join(_find_busiest_week(uploads), "channel_id")
        .select(
            "channel_id",
            (col("value_count") + 1).alias("video_count"),
            col("median").alias("median_gap_seconds"),
            "longest_gap_seconds",
            "busiest_week_videos",
        )
    )


def _compute_upload_gaps(uploads: DataFrame) -> DataFrame:
    """Return the ``gap`` in seconds between a channel's consecutive uploads, weighted by ``copies``."""
    week_window = Window.partitionBy("channel_id", "week").orderBy("second")
    intra_week_gaps = uploads.withColumn(
        "gap", col("second") - lag("second").over(week_window)
    )

    week_bounds = uploads.groupBy("channel_id", "week").agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    channel_window = Window.partitionBy("channel_id").orderBy("week")
    inter_week_gaps = week_bounds.withColumn(
        "gap", col("first") - lag("last").over(channel_window)
    )

    nonzero_gaps = union_by_name([intra_week_gaps, inter_week_gaps]).withColumn(
        "copies", lit(1)
    )
    zero_gaps = uploads.withColumns({"gap": lit(0), "copies": col("videos") - 1})
    gaps = union_by_name([nonzero_gaps, zero_gaps]).filter(
        col("gap").isNotNull() & (col("copies") > 0)
    )
    return gaps.select("channel_id", "gap", "copies")


def _find_busiest_week(uploads: DataFrame) -> DataFrame:
    """Find each channel's peak upload count in a sliding seven-day window, using a sweep line."""
    entry_events = uploads.withColumn("change", col("videos"))
    exit_events = uploads.withColumns(
        {
            "second": col("second") + SECONDS_PER_WEEK,
            "week": col("week") + 1,
            "change": -col("videos"),
        }
    )
    # At the start of a week, the sliding window holds exactly the videos that exit during that week.
    week_window = Window.partitionBy("channel_id", "week")
    initial_count = F.sum(greatest(-col("change"), lit(0))).over(week_window)
    rolling_count = initial_count + F.sum("change").over(week_window.orderBy("second"))
    return (
        union_by_name([entry_events, exit_events])
        .withColumn("in_span", rolling_count)
        .groupBy("channel_id")
        .agg(F.max("in_span").alias("busiest_week_videos"))
    )
