"""Video metrics aggregated by publication date and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    grouping,
    hour,
    lit,
    sequence,
    weekday,
    zeroifnull,
)

from reelmart.functions.expressions import total
from reelmart.functions.times import calendar_parts, to_utc_ntz, utc_day
from reelmart.operators.median import exact_median
from reelmart.schemas import LANGUAGE_COLUMN, VIDEO_COUNT_COLUMNS
from reelmart.sources.inputs import Inputs


def monthly_publication_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate videos, channels, views, likes and comments by UTC publication month.

    Each video is counted once, using its first staged row, and is excluded if that row has a null
    ``published_at``. Null metrics are treated as zero.
    """
    videos = _get_first_videos_with_calendar(
        Inputs(spark, data_dir), "channel_id", *VIDEO_COUNT_COLUMNS
    )
    return videos.groupBy("year_num", "month_num").agg(
        count("*").alias("video_count"),
        count_distinct("channel_id").alias("channel_count"),
        total("viewcount").alias("total_views"),
        total("likecount").alias("total_likes"),
        total("commentcount").alias("total_comments"),
    )


def language_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up videos, channels and first-seen views by language, year and month, with subtotals.

    A null language forms its own group; ``all_languages`` flags the totals across languages.
    """
    videos = _get_first_videos_with_calendar(
        Inputs(spark, data_dir), LANGUAGE_COLUMN, "channel_id", "viewcount"
    )
    grain = [LANGUAGE_COLUMN, "year_num", "month_num"]
    periods = [["year_num", "month_num"], ["year_num"], []]
    grouping_sets = periods + [[LANGUAGE_COLUMN, *period] for period in periods]
    totals = videos.groupingSets(grouping_sets, *grain).agg(
        (grouping(LANGUAGE_COLUMN) == 1).alias("all_languages"),
        count("*").alias("video_count"),
        count_distinct("channel_id").alias("channel_count"),
        total("viewcount").alias("total_views"),
    )
    return totals.select(
        "all_languages", *grain, "video_count", "channel_count", "total_views"
    )


def publishing_slot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute video counts and median views for each of the week's 168 UTC publication hours.

    Shows when channels publish and which slots perform best. Monday is weekday 1, views come from
    each video's latest record, and slots without videos have a null median.
    """
    slot_columns = ["weekday_num", "hour_num"]
    videos = (
        Inputs(spark, data_dir)
        .latest_videos("channel_id", "published_at", "viewcount")
        .dropna(subset=["published_at", "viewcount"])
        .withColumn("weekday_num", weekday(utc_day("published_at")) + 1)
        .withColumn("hour_num", hour(to_utc_ntz("published_at")))
    )
    channel_counts = videos.groupBy(*slot_columns).agg(
        count_distinct("channel_id").alias("channel_count")
    )
    all_slots = spark.range(1, 8, numPartitions=1).select(
        col("id").cast("int").alias("weekday_num"),
        explode(sequence(lit(0), lit(23))).alias("hour_num"),
    )
    slot_stats = channel_counts.join(
        exact_median(videos, slot_columns, "viewcount"), slot_columns
    )
    return all_slots.join(slot_stats, slot_columns, "left").select(
        *slot_columns,
        zeroifnull("value_count").alias("video_count"),
        zeroifnull("channel_count").alias("channel_count"),
        col("median").alias("median_views"),
    )


def _get_first_videos_with_calendar(inputs: Inputs, *columns: str) -> DataFrame:
    videos = inputs.first_videos("published_at", *columns).dropna(subset="published_at")
    return videos.withColumns(calendar_parts(utc_day("published_at")))
