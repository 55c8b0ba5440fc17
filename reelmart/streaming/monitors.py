"""Alerts and running totals over the response streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from reelmart.functions.expressions import total
from reelmart.operators.joins import semi_join, union_by_name
from reelmart.plans.selection import filter_first_page, filter_listed_topics
from reelmart.schemas import VIDEO_COUNT_COLUMNS
from reelmart.session import materialize, run_concurrently
from reelmart.sources.arrivals import (
    deduplicate_stream,
    for_each_micro_batch,
    upsert_streaming_aggregate,
    update_dedup_state,
    response_stream,
)
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import (
    ITEM_KEY,
    ITEM_ORDER,
    RESPONSE_KINDS,
    SEARCH,
    VIDEO,
    ResponseKind,
    parse_body_items,
    parse_valid_items,
)
from reelmart.sources.warehouse import Streams

_WINDOW_SECONDS = 900


def stream_new_video_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit exactly one alert for each first-page video not yet staged for its listed topic.

    The alerts table also serves as the deduplication state. ``response_id`` identifies a response
    that contained the hit.
    """
    inputs = Inputs(spark, data_dir)
    streams = Streams(spark, output_dir)
    folder = streams.folder
    alerts = streams.alerts
    pair_key = ["query_text", "video_id"]

    def process_batch(batch_df: DataFrame) -> None:
        hits = filter_first_page(parse_valid_items(batch_df, SEARCH))
        distinct_hits = hits.groupBy(*pair_key).agg(
            F.min("response_id").alias("response_id")
        )
        pairs = materialize(filter_listed_topics(distinct_hits, inputs.topics))
        staged = semi_join(
            inputs.staged_pairs.select(*pair_key), pairs, pair_key
        ).distinct()
        alerts.append(
            alerts.missing(pairs.join(staged, pair_key, "left_anti"), pair_key)
        )

    for_each_micro_batch(
        response_stream(inputs, SEARCH, folder), process_batch, folder, alerts.name
    )
    return alerts.read()


def stream_video_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each video's first-seen and latest counts, ordered by fetch time, not arrival time.

    A late item can therefore still become a video's first observation. ``sightings`` counts a
    redelivered item only once.
    """
    inputs = Inputs(spark, data_dir)
    streams = Streams(spark, output_dir)
    items = parse_valid_items(response_stream(inputs, VIDEO, streams.folder), VIDEO)
    observations = deduplicate_stream(
        items.select("video_id", *ITEM_ORDER, *VIDEO_COUNT_COLUMNS), ITEM_KEY
    )
    observation = struct(*ITEM_ORDER, *VIDEO_COUNT_COLUMNS)
    first = F.min(observation)
    last = F.max(observation)
    stats = observations.groupBy("video_id").agg(
        first["fetched_at"].alias("first_seen_at"),
        first["viewcount"].alias("first_viewcount"),
        last["fetched_at"].alias("last_seen_at"),
        *(last[name].alias(name) for name in VIDEO_COUNT_COLUMNS),
        count("*").alias("sightings"),
    )
    upsert_streaming_aggregate(stats, streams.video_stats, streams.folder)
    return streams.video_stats.read()


def stream_response_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count failed and empty responses in all three response streams per 15-minute window.

    Responses are deduplicated, and each micro-batch recomputes the windows it affects, however late
    the data arrives.
    """
    inputs = Inputs(spark, data_dir)
    streams = Streams(spark, output_dir)
    folder = streams.folder
    dedup_state = streams.response_sizes
    health = streams.health

    def read_response_sizes(kind: ResponseKind) -> DataFrame:
        return response_stream(inputs, kind, folder).select(
            lit(kind.name).alias("source"),
            "response_id",
            floor(unix_seconds("fetched_at") / _WINDOW_SECONDS).alias("window_no"),
            array_size(parse_body_items()).alias("items"),
        )

    def process_batch(batch_df: DataFrame) -> None:
        responses = materialize(batch_df.distinct())
        window_responses = update_dedup_state(
            dedup_state, responses, ["source", "response_id"], "window_no"
        )
        window_start = timestamp_seconds(col("window_no") * _WINDOW_SECONDS).alias(
            "window_start"
        )
        window_stats = window_responses.groupBy("source", window_start).agg(
            count("*").alias("responses"),
            count_if(col("items").isNull()).alias("unreadable_bodies"),
            count_if(col("items") == 0).alias("empty_bodies"),
            total("items").alias("item_count"),
        )
        health.upsert(window_stats)

    response_sizes = union_by_name(
        run_concurrently(
            spark, *(partial(read_response_sizes, kind) for kind in RESPONSE_KINDS)
        )
    )
    for_each_micro_batch(response_sizes, process_batch, folder, health.name)
    return health.read()
