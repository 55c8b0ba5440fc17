"""Extraction coverage reports: records dropped at each step, and the effect of other settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    least,
    lit,
    sequence,
    unix_seconds,
    when,
)

from reelmart.functions.expressions import total
from reelmart.functions.times import utc_day
from reelmart.operators.joins import lookup_join, union_by_name
from reelmart.plans.selection import (
    ANY_RUN,
    SAME_RUN,
    get_latest_subscriber_counts,
    filter_first_page,
    in_search_scope,
    rank_by_relevance,
    filter_listed_topics,
)
from reelmart.settings import MIN_SUBSCRIBERS, PAGE_SIZE
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import (
    SEARCH,
    VIDEO,
    parse_body_items,
    deduplicate_items,
)

_COUNT_COLUMN_BY_KEY = {
    "query_text": "topic_count",
    "video_id": "video_count",
    "channel_id": "channel_count",
}


def extraction_funnel(
    spark: SparkSession, data_dir: str, min_subscribers: int = MIN_SUBSCRIBERS
) -> DataFrame:
    """Count the search results that pass each extraction step, per run and topic.

    After ``returned``, each step counts a subset of the previous one: on the first page, valid,
    channel details found, subscriber threshold met, video details found. The largest drop shows why
    a topic yields few videos.
    """
    inputs = Inputs(spark, data_dir)
    searches = inputs.responses(SEARCH)
    group_key = ["batch_id", "query_text"]
    item_count = coalesce(array_size(parse_body_items()), lit(0))
    response_sizes = searches.select(
        "response_id", *group_key, item_count.alias("size")
    ).distinct()
    response_counts = response_sizes.groupBy(*group_key).agg(
        count("*").alias("responses"),
        F.sum("size").alias("returned"),
        F.sum(least("size", lit(PAGE_SIZE))).alias("top_five"),
    )

    channel_key = ["batch_id", "channel_id"]
    video_key = ["batch_id", "video_id"]
    channels = get_latest_subscriber_counts(inputs, SAME_RUN)
    videos = inputs.items(VIDEO).select(*video_key).distinct()
    hits = deduplicate_items(filter_first_page(inputs.items(SEARCH)))
    hits = lookup_join(hits, channels, channel_key, "left")
    hits = lookup_join(
        hits, videos.withColumn("answered", lit(True)), video_key, "left"
    )
    meets_threshold = col("subscriber_count") >= min_subscribers
    hit_counts = hits.groupBy(*group_key).agg(
        count("*").alias("valid_hits"),
        count("subscriber_count").alias("channel_known"),
        count_if(meets_threshold).alias("big_enough"),
        count_if(meets_threshold & col("answered")).alias("with_details"),
    )
    return response_counts.join(hit_counts, group_key, "left").fillna(0)


def watermark_missed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving videos, indexed only after the watermark passed their publication time.

    ``lookback_seconds`` is the extra lookback the first run after indexing needed to find the video.
    """
    inputs = Inputs(spark, data_dir)
    pairs = (
        in_search_scope(inputs.search_candidates)
        .filter(col("published_at").isNotNull())
        .groupBy("query_text", "video_id")
        .agg(
            F.min("published_at").alias("published_at"),
            F.min("indexed_at").alias("indexed_at"),
        )
        .withColumn("day", utc_day("indexed_at"))
    )
    # A run is the first to see videos indexed since the previous run. Exploding that interval by day
    # turns the range join into an equi-join. The unpartitioned window has only one row per run.
    run_starts = inputs.run_log.select(
        col("start_date").alias("first_run_start")
    ).distinct()
    run_intervals = run_starts.withColumn(
        "previous_start", lag("first_run_start").over(Window.orderBy("first_run_start"))
    )
    days = sequence(utc_day("previous_start"), utc_day("first_run_start"))
    pairs_with_run = lookup_join(
        pairs, run_intervals.withColumn("day", explode(days)), ["day"]
    ).filter(
        (col("previous_start") < col("indexed_at"))
        & (col("indexed_at") <= col("first_run_start"))
    )
    lookback = unix_seconds("previous_start") - unix_seconds("published_at")
    missed = pairs_with_run.withColumn("lookback_seconds", lookback).filter(
        col("lookback_seconds") > 0
    )
    return filter_listed_topics(missed, inputs.topics).select(
        "query_text",
        "video_id",
        "published_at",
        "indexed_at",
        "first_run_start",
        "lookback_seconds",
    )


def selection_settings_sweep(
    spark: SparkSession,
    data_dir: str,
    page_sizes: Sequence[int] = (5, 10, 25, 50),
    thresholds: Sequence[int] = (0, 100, 1_000, 10_000, 100_000),
) -> DataFrame:
    """Count the results selected per page size and subscriber threshold, ignoring the watermark.

    This previews the effect of changing either setting without making any API requests.
    Every combination has a row, with zero counts if nothing is selected.
    """
    inputs = Inputs(spark, data_dir)
    ranked = rank_by_relevance(
        in_search_scope(inputs.search_candidates),
        max(page_sizes),
        also=[F.min("channel_id").alias("channel_id")],
    )
    channels = get_latest_subscriber_counts(inputs, ANY_RUN)
    pairs = lookup_join(
        filter_listed_topics(ranked, inputs.topics), channels, ["channel_id"]
    )

    exploded_page_sizes = explode(lit(sorted(set(page_sizes))))
    exploded_thresholds = explode(lit(sorted(set(thresholds))).cast("array<bigint>"))
    first_page_pairs = pairs.withColumn("max_results", exploded_page_sizes).filter(
        "hit_rank <= max_results"
    )
    # A topic, video or channel meets a threshold if and only if its largest channel does, so
    # deduplicate once per page size and apply the thresholds to the aggregated result.
    eligible_entities = (
        first_page_pairs.withColumnsRenamed(_COUNT_COLUMN_BY_KEY)
        .unpivot(
            ["max_results", "subscriber_count"],
            list(_COUNT_COLUMN_BY_KEY.values()),
            "measure",
            "id",
        )
        .groupBy("max_results", "measure", "id")
        .agg(
            F.max("subscriber_count").alias("subscriber_count"),
            count("*").alias("pairs"),
        )
        .withColumn("min_subscribers", exploded_thresholds)
        .filter("subscriber_count >= min_subscribers")
    )
    settings_grid = (
        spark.range(1, numPartitions=1)
        .select(exploded_page_sizes.alias("max_results"))
        .withColumn("min_subscribers", exploded_thresholds)
    )
    pair_count = total(when(col("measure") == "channel_count", col("pairs")))
    return (
        union_by_name([eligible_entities, settings_grid])
        .groupBy("max_results", "min_subscribers")
        .agg(
            pair_count.alias("pair_count"),
            *(
                count_if(col("measure") == name).alias(name)
                for name in _COUNT_COLUMN_BY_KEY.values()
            ),
        )
    )
