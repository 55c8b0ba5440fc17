"""Repair the mart and compact staging. Each rewrite adds a table version and keeps the old one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from reelmart.operators.joins import anti_join, lookup_join, union_by_name
from reelmart.operators.picking import first_per_key, top_n_per_key
from reelmart.plans.admission import LoadCandidates, quarantine
from reelmart.plans.dimensions import get_date_key_lookup
from reelmart.plans.mart import create_tables
from reelmart.plans.selection import filter_listed_topics
from reelmart.schemas import STAGING_ORDER
from reelmart.session import materialize
from reelmart.sources.inputs import Inputs
from reelmart.sources.warehouse import Mart, Staged, Staging


def deduplicate_dates(mart: Mart) -> None:
    """Deduplicate the date dimension by date and the channel facts by channel, keeping the first.

    Facts are remapped to the surviving date keys before the duplicate keys are deleted, so an
    interruption never leaves a dangling foreign key.
    """
    dates = mart.dates.read()
    parents = {"date_id": dates, "channel_id": mart.channels.read()}
    candidates = LoadCandidates(
        mart.channel_facts, mart.channel_facts.read(), parents=parents
    )
    quarantine(mart, candidates)

    remapped_facts = _remap_date_keys(candidates.admitted(), dates)
    sort_columns = ["created_at", "subscriber_count", "video_count", "date_id"]
    order_by = [col(name).asc_nulls_last() for name in sort_columns]
    mart.channel_facts.replace(
        top_n_per_key(remapped_facts, ["channel_id"], order_by, 1, "rank")
    )
    if mart.video_facts.exists():
        mart.video_facts.replace(_remap_date_keys(mart.video_facts.read(), dates))
    mart.dates.replace(first_per_key(dates, ["full_date"], ["date_id"]))


def repair_duplicate_dates(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Repair a prior mart with duplicate rows in its date dimension, and return its channel facts.

    Each duplicate date has fanned out the facts joined to it. The repair keeps the lowest key per
    date and the earliest fact per channel, and quarantines orphaned facts.
    """
    mart = Mart(spark, mart_dir)
    create_tables(
        mart, Inputs(spark, data_dir), [mart.channels, mart.dates, mart.channel_facts]
    )
    deduplicate_dates(mart)
    return lookup_join(
        mart.channel_facts.read(), mart.dates.read(), ["date_id"]
    ).select(
        "channel_id",
        "date_id",
        "full_date",
        "subscriber_count",
        "video_count",
        "created_at",
    )


def get_first_and_latest_rows(staged: DataFrame, key: str) -> DataFrame:
    """Return the full first and latest staged rows per key, or one row if they are the same."""
    row_struct = struct(*staged.columns)
    sort_key = struct(*STAGING_ORDER)
    first_and_latest = staged.groupBy(key).agg(
        min_by(row_struct, sort_key).alias("first"),
        max_by(row_struct, sort_key).alias("latest"),
    )
    is_single_row = col("first.row_id") == col("latest.row_id")
    retained_rows = when(is_single_row, array("first")).otherwise(
        array("first", "latest")
    )
    return first_and_latest.select(inline(retained_rows))


def compact_staged_videos(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Compact video staging to each video's first and latest row, and report why each was kept.

    Without compaction, staging grows every time a video is seen. Reports on first and latest rows
    are unaffected, but the intermediate history is discarded, so load the mart first.
    """
    original_videos = Inputs(spark, data_dir).staged_videos
    staging = Staging(spark, staging_dir)
    staging.videos.replace(get_first_and_latest_rows(original_videos, "video_id"))

    history_stats = original_videos.groupBy("video_id").agg(
        count("*").alias("rows_before"),
        min_by("row_id", struct(*STAGING_ORDER)).alias("first_row_id"),
    )
    kept_as = (
        when(col("rows_before") == 1, "only")
        .when(col("row_id") == col("first_row_id"), "first")
        .otherwise("latest")
    )
    compacted_videos = staging.videos.read().join(history_stats, "video_id")
    return compacted_videos.select(
        "row_id",
        "batch_id",
        "video_id",
        "viewcount",
        kept_as.alias("kept_as"),
        "rows_before",
    )


def purge_unlisted_topics(
    staged: Staged, topics: DataFrame, staging: Staging
) -> DataFrame:
    """Write ``staged`` to ``staging``, excluding rows that came only from unlisted topics.

    Returns the deleted row counts per topic, video and channel. All deletions are derived from the
    pairs, so that table is rewritten last and an interrupted purge can be rerun.
    """
    retired_topics = anti_join(
        staged.pairs.select("query_text").distinct(), topics, ["query_text"]
    )
    orphaned_videos = materialize(
        _find_orphaned_keys(staged.pairs, retired_topics, "query_text", "video_id")
    )
    orphaned_channels = materialize(
        _find_orphaned_keys(staged.videos, orphaned_videos, "video_id", "channel_id")
    )
    staging.channels.replace(
        anti_join(staged.channels, orphaned_channels, ["channel_id"])
    )
    staging.videos.replace(anti_join(staged.videos, orphaned_videos, ["video_id"]))
    staging.pairs.replace(filter_listed_topics(staged.pairs, topics))
    return union_by_name(
        [
            _count_deleted_rows("topic", staged.pairs, retired_topics, "query_text"),
            _count_deleted_rows("video", staged.videos, orphaned_videos, "video_id"),
            _count_deleted_rows(
                "channel", staged.channels, orphaned_channels, "channel_id"
            ),
        ]
    )


def purge_retired_topics(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Delete the pairs of topics no longer listed, and the videos and channels this orphans.

    Videos that never had a pair are kept. Returns the number of rows deleted for each affected
    topic, video and channel.
    """
    inputs = Inputs(spark, data_dir)
    return purge_unlisted_topics(
        inputs.staged, inputs.topics, Staging(spark, staging_dir)
    )


def _remap_date_keys(facts: DataFrame, dates: DataFrame) -> DataFrame:
    surviving_keys = get_date_key_lookup(dates).withColumnRenamed("date_id", "survivor")
    key_mapping = dates.join(surviving_keys, "full_date").select("date_id", "survivor")
    joined = lookup_join(facts, key_mapping, ["date_id"], "left")
    return joined.withColumn("date_id", coalesce("survivor", "date_id")).drop(
        "survivor"
    )


def _find_orphaned_keys(
    df: DataFrame, deleted_owners: DataFrame, owner_key: str, target_key: str
) -> DataFrame:
    """Return the ``target_key`` values whose rows all have an ``owner_key`` in ``deleted_owners``."""
    key_pairs = df.select(owner_key, target_key).distinct()
    flagged_pairs = lookup_join(
        key_pairs, deleted_owners.withColumn("leaves", lit(True)), [owner_key], "left"
    )
    orphan_flags = flagged_pairs.groupBy(target_key).agg(
        bool_and(col("leaves").isNotNull()).alias("lost")
    )
    return orphan_flags.filter("lost").select(target_key)


def _count_deleted_rows(
    entity: str, df: DataFrame, deleted_keys: DataFrame, key: str
) -> DataFrame:
    counts = (
        df.groupBy(key)
        .agg(count("*").alias("rows_deleted"))
        .join(deleted_keys, key, "left_semi")
    )
    return counts.select(
        lit(entity).alias("entity"), col(key).alias("entity_key"), "rows_deleted"
    )
