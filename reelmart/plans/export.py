"""Export the star schema as one denormalized table that reporting tools can query without joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_set, size, sort_array

from reelmart import schemas
from reelmart.operators.joins import lookup_join
from reelmart.operators.picking import top_n_per_key
from reelmart.schemas import VIDEO_COUNT_COLUMNS
from reelmart.session import new_scratch_path
from reelmart.sources.older_mart import OlderMart
from reelmart.sources.table import Table
from reelmart.sources.warehouse import Mart


def export_reporting_table(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write one row per video in a stored mart, with its fact, channel and topics.

    If legacy loads left duplicate facts for a video or channel, the earliest is used, with ties
    broken by the lowest values. Missing facts and dangling keys produce nulls, so no video is
    dropped or duplicated. The previous export stays readable until this one is complete.
    """
    mart = Mart(spark, data_dir)
    read_table = OlderMart(spark, data_dir).prior
    video_facts = _get_first_fact_per_key(
        read_table(mart.video_facts),
        "video_id",
        *VIDEO_COUNT_COLUMNS,
        "channel_id",
        "date_id"
    )
    subscriber_counts = _get_first_fact_per_key(
        read_table(mart.channel_facts), "channel_id", "subscriber_count"
    )
    dates = read_table(mart.dates).select(
        "date_id", col("full_date").alias("published_date")
    )
    pairs = lookup_join(read_table(mart.bridge), read_table(mart.topics), ["query_id"])
    sorted_topics = sort_array(collect_set("query_text"))
    topic_lists = pairs.groupBy("video_id").agg(
        size(sorted_topics).alias("topic_count"),
        array_join(sorted_topics, "|").alias("topics_text"),
    )

    videos = (
        read_table(mart.videos)
        .join(video_facts, "video_id", "left")
        .join(topic_lists, "video_id", "left")
    )
    for join_key, lookup_df in (
        ("lang_id", read_table(mart.languages)),
        ("date_id", dates),
        (
            "channel_id",
            read_table(mart.channels).join(subscriber_counts, "channel_id", "full"),
        ),
    ):
        videos = lookup_join(videos, lookup_df, [join_key], "left")

    output_dir = export_dir or new_scratch_path(spark, "export")
    export_table = Table(
        spark, output_dir, "reporting_videos", schemas.REPORTING_VIDEOS
    )
    export_table.replace(videos.fillna({"topic_count": 0, "topics_text": ""}))
    return export_table.read()


def _get_first_fact_per_key(facts: DataFrame, key: str, *columns: str) -> DataFrame:
    order_by = [col(name).asc_nulls_last() for name in ("created_at", *columns)]
    return top_n_per_key(facts, [key], order_by, 1, "rank").select(key, *columns)
