"""Select a run's videos by search scope, watermark, first page and subscriber threshold.

``scope_keys`` holds the extra key columns that control where details may come from: the same run as
the search hit (``SAME_RUN``) or any run (``ANY_RUN``).
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnan,
    lit,
    unix_seconds,
    when,
)

from reelmart.operators.joins import semi_join, hint_shuffle_join
from reelmart.operators.picking import top_n_per_key
from reelmart.settings import PAGE_SIZE, SEARCH_EVENT_TYPE, SEARCH_KIND
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import CHANNEL, SEARCH, get_latest_items

SAME_RUN = ("batch_id",)
ANY_RUN = ()


def get_latest_run_start(run_log: DataFrame) -> DataFrame:
    """Return one row with the ``start_date`` of the latest logged run, null if there is none."""
    return run_log.agg(F.max("start_date").alias("start_date"))


def read_watermark(run_log: DataFrame) -> datetime | None:
    """Return the latest logged start in whole seconds, as a Python value for predicate pushdown."""
    seconds = (
        get_latest_run_start(run_log).select(unix_seconds("start_date")).first()[0]
    )
    return None if seconds is None else datetime.fromtimestamp(seconds, timezone.utc)


def in_search_scope(candidates: DataFrame) -> DataFrame:
    """Filter to the candidates a search can return: completed videos with a non-null id."""
    return candidates.filter(
        col("video_id").isNotNull()
        & (col("kind") == SEARCH_KIND)
        & (col("event_type") == SEARCH_EVENT_TYPE)
    )


def filter_published_since(
    candidates: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return the candidates published at or after the watermark, or all of them if it is None."""
    if watermark is None:
        return candidates
    return candidates.filter(col("published_at") >= lit(watermark))


def rank_by_relevance(
    candidates: DataFrame, page_size: int = PAGE_SIZE, also: Sequence[Column] = ()
) -> DataFrame:
    """Return each topic's top distinct videos with their ``hit_rank``, ranking unscored ones last.

    Duplicate videos are ranked by their highest score. ``also`` lists additional aggregates to
    compute per topic and video.
    """
    max_relevance = F.max(when(~isnan("relevance"), col("relevance"))).alias(
        "relevance"
    )
    videos = candidates.groupBy("query_text", "video_id").agg(max_relevance, *also)
    order_by = [col("relevance").desc_nulls_last(), "video_id"]
    return top_n_per_key(videos, ["query_text"], order_by, page_size, "hit_rank")


def search_new_videos(
    candidates: DataFrame, topics: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Return each listed topic's first page of videos published since the last run."""
    new_candidates = filter_published_since(
        in_search_scope(candidates), read_watermark(run_log)
    )
    return filter_listed_topics(rank_by_relevance(new_candidates), topics)


def filter_listed_topics(df: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the rows whose ``query_text`` is in ``topics``."""
    return semi_join(df, hint_shuffle_join(topics), ["query_text"])


def get_expected_searches(inputs: Inputs) -> DataFrame:
    """Pair each listed ``query_text`` with every landed ``batch_id``, whether searched or not."""
    batch_ids = inputs.responses(SEARCH).agg(collect_set("batch_id")).scalar()
    topics = inputs.topics.withColumn("runs", batch_ids)
    return topics.select(explode("runs").alias("batch_id"), "query_text")


def filter_first_page(search_items: DataFrame) -> DataFrame:
    """Return first-page items by original position, so dropping one never promotes a later one."""
    return search_items.filter(col("item_no") <= PAGE_SIZE)


def get_listed_topic_hits(search_items: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the first-page items of listed topics."""
    return filter_listed_topics(filter_first_page(search_items), topics)


def filter_by_min_subscribers(
    df: DataFrame, channels: DataFrame, scope_keys: Sequence[str], min_subscribers: int
) -> DataFrame:
    """Keep rows whose channel's latest count meets ``min_subscribers``, dropping unknown channels."""
    eligible_channels = channels.filter(col("subscriber_count") >= min_subscribers)
    return semi_join(
        df, hint_shuffle_join(eligible_channels), [*scope_keys, "channel_id"]
    )


def get_latest_subscriber_counts(
    inputs: Inputs, scope_keys: Sequence[str]
) -> DataFrame:
    """Return the ``subscriber_count`` from each channel's latest valid response item."""
    return get_latest_items(
        inputs.items(CHANNEL), [*scope_keys, "channel_id"], ["subscriber_count"]
    )
