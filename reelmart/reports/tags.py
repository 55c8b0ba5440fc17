"""Tag trends, co-occurrence and topic suggestions, based on each video's latest record."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, desc, explode, lag, size, trunc, when

from reelmart.functions.expressions import evaluate_once, total
from reelmart.functions.text import clean_tag, tag_set
from reelmart.functions.times import utc_day
from reelmart.operators.cooccurrence import find_frequent_pairs
from reelmart.operators.joins import anti_join, lookup_join
from reelmart.operators.picking import top_n_per_key
from reelmart.session import materialize
from reelmart.sources.inputs import Inputs


def get_tagged_videos(inputs: Inputs, *columns: str) -> DataFrame:
    """Return videos with at least one tag, with ``tags`` normalized, deduplicated and sorted."""
    videos = inputs.latest_videos("tags", *columns).withColumn(
        "tags", evaluate_once(tag_set("tags"))
    )
    return videos.filter(size("tags") > 0)


def tag_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos per tag and publication month, alongside the previous month's count.

    ``month_share`` is the fraction of the month's tagged videos that have the tag, which makes
    months with different volumes comparable.
    """
    videos = (
        get_tagged_videos(Inputs(spark, data_dir), "published_at", "viewcount")
        .withColumn("month_start", trunc(utc_day("published_at"), "month"))
        .dropna(subset="month_start")
    )
    monthly_totals = videos.groupBy("month_start").agg(
        F.count("*").alias("month_videos")
    )
    tag_counts = (
        videos.withColumn("tag_text", explode("tags"))
        .groupBy("tag_text", "month_start")
        .agg(F.count("*").alias("video_count"), total("viewcount").alias("total_views"))
    )
    tag_window = Window.partitionBy("tag_text").orderBy("month_start")
    is_consecutive = lag("month_start").over(tag_window) == add_months(
        "month_start", -1
    )
    previous_count = when(
        is_consecutive, lag("video_count").over(tag_window)
    ).otherwise(0)
    trends = tag_counts.withColumn("previous_count", previous_count)
    return lookup_join(trends, monthly_totals, ["month_start"]).select(
        *trends.columns, (col("video_count") / col("month_videos")).alias("month_share")
    )


def tag_cooccurrence(
    spark: SparkSession, data_dir: str, min_videos: int = 5
) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_videos`` videos, with their lift.

    ``lift`` is the ratio of observed to expected co-occurrence; a high value indicates synonyms or
    related tags. Each pair appears once, with ``tag_a < tag_b``.
    """
    videos = materialize(get_tagged_videos(Inputs(spark, data_dir)).select("tags"))
    total_videos = videos.agg(F.count("*")).scalar()
    lift = col("both_count") / col("a_count") * total_videos / col("b_count")
    pairs = find_frequent_pairs(videos, "tags", min_videos).withColumn("lift", lift)
    return pairs.withColumnsRenamed({"a": "tag_a", "b": "tag_b"})


def suggest_topics_from_tags(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each topic's most distinctive tags that are not already search topics.

    A tag must appear in at least two of the topic's videos. Its ``score`` is that video count times
    the topic's share of all videos with the tag, favoring tags common in the topic and rare
    elsewhere.
    """
    inputs = Inputs(spark, data_dir)
    videos = get_tagged_videos(inputs)
    tag_text = explode("tags").alias("tag_text")
    existing_topics = inputs.topics.select(
        clean_tag("query_text").alias("tag_text")
    ).distinct()
    global_counts = (
        videos.select(tag_text)
        .groupBy("tag_text")
        .agg(F.count("*").alias("all_videos"))
    )
    topic_counts = (
        lookup_join(inputs.distinct_pairs(), videos, ["video_id"])
        .select("query_text", tag_text)
        .groupBy("query_text", "tag_text")
        .agg(F.count("*").alias("topic_videos"))
        .filter(col("topic_videos") >= 2)
    )
    scored = lookup_join(
        topic_counts,
        anti_join(global_counts, existing_topics, ["tag_text"]),
        ["tag_text"],
    )
    scored = scored.withColumn("score", col("topic_videos") ** 2 / col("all_videos"))
    order_by = [desc("score"), "tag_text"]
    return top_n_per_key(
        scored, ["query_text"], order_by, count, "suggestion_rank"
    ).select(
        "query_text",
        "suggestion_rank",
        "tag_text",
        "topic_videos",
        "all_videos",
        "score",
    )
