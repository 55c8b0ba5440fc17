"""Steps that turn the search index and landed search hits into a run's staging rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, lit, to_json

from reelmart.functions.text import flatten_tags
from reelmart.functions.times import request_time
from reelmart.operators.joins import union_by_name
from reelmart.plans.details import get_details_per_run
from reelmart.plans.extraction import extract, build_hit_lists
from reelmart.plans.selection import (
    SAME_RUN,
    get_latest_subscriber_counts,
    in_search_scope,
    get_latest_run_start,
    get_listed_topic_hits,
    rank_by_relevance,
    filter_by_min_subscribers,
    filter_published_since,
    read_watermark,
)
from reelmart.session import run_concurrently
from reelmart.settings import MIN_SUBSCRIBERS
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import (
    CHANNEL,
    ITEM_KEY,
    SEARCH,
    VIDEO,
    deduplicate_items,
)
from reelmart.sources.warehouse import Staged, Staging


def last_run_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged run's start (null if none) and the video count published since."""
    watermark = (
        get_latest_run_start(Inputs(spark, data_dir).run_log)
        .scalar()
        .alias("watermark")
    )
    new_videos = in_search_scope(filter_published_after(spark, data_dir))
    return new_videos.agg(count_distinct("video_id").alias("videos_since")).select(
        watermark, "*"
    )


def format_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the start of each topic's last run with a staged hit as a request lower bound."""
    inputs = Inputs(spark, data_dir)
    runs_by_topic = inputs.in_logged_runs(inputs.staged_pairs).groupBy("query_text")
    return runs_by_topic.agg(request_time(F.max("start_date")).alias("published_after"))


def filter_search_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the search candidates to completed videos."""
    return in_search_scope(Inputs(spark, data_dir).search_candidates)


def filter_published_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the search candidates to those published since the last logged run."""
    inputs = Inputs(spark, data_dir)
    return filter_published_since(
        inputs.search_candidates, read_watermark(inputs.run_log)
    )


def top_k_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's first page of results with no watermark, as in an initial run."""
    return rank_by_relevance(filter_search_scope(spark, data_dir))


def filter_min_subscribers(
    spark: SparkSession, data_dir: str, min_subscribers: int = MIN_SUBSCRIBERS
) -> DataFrame:
    """Return listed topics' first-page hits whose channel met ``min_subscribers`` in that run."""
    inputs = Inputs(spark, data_dir)
    hits = get_listed_topic_hits(inputs.items(SEARCH), inputs.topics)
    eligible_hits = filter_by_min_subscribers(
        hits, get_latest_subscriber_counts(inputs, SAME_RUN), SAME_RUN, min_subscribers
    )
    return deduplicate_items(
        eligible_hits.select(*ITEM_KEY, "batch_id", "query_text", *SEARCH.columns)
    )


def group_hits_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect eligible video IDs per run and listed topic into a JSON array (``[]`` if none)."""
    return build_hit_lists(Inputs(spark, data_dir)).withColumn(
        "video_ids", to_json("video_ids")
    )


def explode_query_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode eligible video lists into one row per topic-video pair, dropping empty lists."""
    video_id = explode("video_ids").alias("video_id")
    return build_hit_lists(Inputs(spark, data_dir)).select(
        "batch_id", "query_text", video_id
    )


def distinct_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's eligible video IDs, deduplicated across topics."""
    return (
        _build_staged_rows(spark, data_dir)
        .pairs.select("batch_id", "video_id")
        .distinct()
    )


def lookup_video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up details for each run's eligible videos, omitting videos with no response."""
    videos = _build_staged_rows(spark, data_dir).videos
    return videos.select("batch_id", *VIDEO.columns, *flatten_tags("tags")).drop("tags")


def distinct_channel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct channel IDs in the details of each run's eligible videos."""
    return (
        _build_staged_rows(spark, data_dir)
        .videos.select("batch_id", "channel_id")
        .distinct()
    )


def lookup_channel_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up channel details for each run's fetched videos."""
    return _build_staged_rows(spark, data_dir).channels.select(
        "batch_id", *CHANNEL.columns
    )


def append_staging(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Append the landed runs to existing staging data and return row counts per table and run."""
    inputs = Inputs(spark, data_dir)
    staging = Staging(spark, staging_dir)
    tables = staging.staged_tables
    initial_data = zip(tables, inputs.staged)
    run_concurrently(
        spark, *(partial(table.create, rows) for table, rows in initial_data)
    )
    extract(inputs, staging)
    rows = union_by_name(
        t.read().select(lit(t.name).alias("table_name"), "batch_id") for t in tables
    )
    return rows.groupBy("table_name", "batch_id").agg(count("*").alias("row_count"))


def _build_staged_rows(spark: SparkSession, data_dir: str) -> Staged:
    inputs = Inputs(spark, data_dir)
    details = get_details_per_run(inputs)
    pairs = details.kept_pairs(inputs.items(SEARCH), inputs.topics, MIN_SUBSCRIBERS)
    return details.for_pairs(pairs)
