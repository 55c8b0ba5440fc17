"""Streaming version of the daily run: one mart load per micro-batch of search responses."""

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, unix_micros, when

from reelmart.operators.joins import lookup_join
from reelmart.plans.details import Details, latest_details
from reelmart.plans.mart import create_tables, load_mart, build_topic_videos
from reelmart.plans.selection import get_listed_topic_hits
from reelmart.plans.staging import quarantine_responses
from reelmart.schemas import LANGUAGE_COLUMN
from reelmart.session import (
    materialize,
    meanwhile,
    run_concurrently,
    ensure_min_partitions,
)
from reelmart.settings import DEFAULT_LOAD_DATE, MIN_SUBSCRIBERS
from reelmart.sources.arrivals import for_each_micro_batch, response_stream
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import (
    DETAIL_KINDS,
    SEARCH,
    filter_valid_items,
    checked_items,
    rejected,
)
from reelmart.sources.warehouse import Mart, Staged, Staging

_PAIR_KEY = ("batch_id", "query_text", "video_id")
_HIT_KEY = (*_PAIR_KEY, "channel_id")


def stream_into_mart(
    inputs: Inputs, mart: Mart, load_date: date, min_subscribers: int = MIN_SUBSCRIBERS
) -> None:
    """Load each new micro-batch of search responses, joined with all details landed so far.

    A hit with no response yet for its channel, video or video's channel is stored as pending.
    Pending hits are re-evaluated on every micro-batch, and when a call finds no new searches. The
    loaders are idempotent, so replaying a micro-batch is safe; loaded videos are never updated.
    """
    spark = inputs.spark
    staging = Staging(inputs.spark, mart.folder)
    pending = staging.pending_hits

    def read_current_details() -> Details:
        details = latest_details(inputs, staging)
        details.quarantine(staging)
        return details

    # Only directory sources can receive new responses mid-stream, so single files are safe to cache.
    if all(inputs.is_single_file(kind.table) for kind in DETAIL_KINDS):
        read_current_details = cache(read_current_details)
    searches, initial_details, _ = run_concurrently(
        spark,
        partial(response_stream, inputs, SEARCH, mart.folder),
        read_current_details,
        partial(create_tables, mart),
    )

    def load_hits(classified_hits: DataFrame, details: Details) -> None:
        eligible = details.for_pairs(
            classified_hits.filter("is_kept").select(*_PAIR_KEY)
        )
        videos, channels = run_concurrently(
            spark,
            partial(_to_staged_rows, eligible.videos),
            partial(_to_staged_rows, eligible.channels),
        )
        load_mart(mart, Staged(videos, channels, eligible.pairs), load_date)
        pending.replace(classified_hits.dropna(subset="awaits"))

    def process_batch(batch_df: DataFrame) -> None:
        items = checked_items(ensure_min_partitions(batch_df), SEARCH)
        details = read_current_details()
        with meanwhile(
            spark, partial(quarantine_responses, staging, rejected(items, SEARCH))
        ):
            new_hits = get_listed_topic_hits(
                filter_valid_items(items), inputs.topics
            ).select(*_HIT_KEY)
            hits = new_hits.union(pending.read().select(*_HIT_KEY)).distinct()
            load_hits(_classify_hits(hits, details, min_subscribers), details)

    if not for_each_micro_batch(searches, process_batch, mart.folder, "mart"):
        pending_hits = pending.read().withColumnRenamed("awaits", "awaited")
        classified_hits = _classify_hits(pending_hits, initial_details, min_subscribers)
        if not classified_hits.filter("awaits IS DISTINCT FROM awaited").isEmpty():
            load_hits(classified_hits, initial_details)


def incremental_stream_load(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
    topics_file: str | None = None,
) -> DataFrame:
    """Stream search responses into an initially empty mart and return the videos per topic.

    Rerunning with the same ``mart_dir`` loads only newly landed data: new searches, or details that
    pending hits were missing. ``viewcount`` is null if the video's channel was rejected.
    ``topics_file`` is the path to a JSON file whose ``queries`` override the topics table.
    """
    mart = Mart(spark, mart_dir)
    stream_into_mart(Inputs(spark, data_dir, topics_file), mart, load_date)
    return build_topic_videos(mart).select(
        "query_text",
        "video_id",
        "video_title",
        LANGUAGE_COLUMN,
        "video_duration",
        "viewcount",
    )


def _classify_hits(
    hits: DataFrame, details: Details, min_subscribers: int
) -> DataFrame:
    """Add ``is_kept`` (subscriber threshold met) and ``awaits`` (first missing response)."""
    videos = details.videos_of(hits).select(
        "video_id", col("channel_id").alias("owner_id")
    )
    channels = details.channels_of(
        hits.select("channel_id").union(videos.select("owner_id"))
    )
    subscriber_counts = channels.select("channel_id", "subscriber_count")
    enriched = lookup_join(
        lookup_join(hits, subscriber_counts, ["channel_id"], "left"),
        videos,
        ["video_id"],
        "left",
    )
    enriched = lookup_join(
        enriched, subscriber_counts.toDF("owner_id", "owner_size"), ["owner_id"], "left"
    )
    is_eligible = col("subscriber_count") >= min_subscribers
    missing_response = (
        when(isnull("subscriber_count"), "channel")
        .when(is_eligible & isnull("owner_id"), "video")
        .when(is_eligible & isnull("owner_size"), "channel of the video")
    )
    status_columns = (is_eligible.alias("is_kept"), missing_response.alias("awaits"))
    return materialize(enriched.select(*hits.columns, *status_columns))


def _to_staged_rows(items: DataFrame) -> DataFrame:
    """Derive ``row_id`` from the fetch time so that later responses overwrite earlier ones."""
    return materialize(items.withColumn("row_id", unix_micros("fetched_at")))
