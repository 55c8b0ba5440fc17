"""Loaders for the bridge table and the two fact tables.

Each loader is idempotent and expects the dimensions to have been loaded from the same rows. If
``parents`` is omitted, the loader looks them up in the dimension tables.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelmart.operators.constraints import ParentTables
from reelmart.operators.joins import anti_join, hint_shuffle_join, upsert
from reelmart.operators.picking import first_per_key, last_per_key
from reelmart.plans.admission import (
    deduplicate_pairs,
    build_channel_fact_candidates,
    build_pair_candidates,
    build_video_fact_candidates,
)
from reelmart.plans.dimensions import with_date_key, with_topic_key
from reelmart.sources.warehouse import Mart


def with_created_at(facts: DataFrame, load_date: date) -> DataFrame:
    """Add a ``created_at`` column set to the load date."""
    return facts.withColumn("created_at", lit(load_date))


def load_bridge(
    mart: Mart, staged_pairs: DataFrame, parents: ParentTables | None = None
) -> None:
    """Append new video-topic pairs, each with the first run that found it. No pair is deleted."""
    pairs = deduplicate_pairs(staged_pairs)
    keyed_pairs = with_topic_key(
        build_pair_candidates(mart, pairs, parents).admitted(), mart.topics.read()
    )
    join_keys = ["video_id", "query_id"]
    mart.bridge.append(
        anti_join(
            keyed_pairs,
            hint_shuffle_join(mart.bridge.keys_for(staged_pairs, join_keys)),
            join_keys,
        )
    )


def load_video_facts(
    mart: Mart,
    staged_videos: DataFrame,
    load_date: date,
    parents: ParentTables | None = None,
) -> None:
    """Insert a fact for each video that has none yet, using its first valid row."""
    candidates = build_video_fact_candidates(mart, staged_videos, parents)
    new_candidates = replace(
        candidates, rows=mart.video_facts.missing(candidates.rows, ["video_id"])
    )
    new_facts = with_date_key(
        new_candidates.one_per("video_id", first_per_key), mart.dates.read()
    )
    mart.video_facts.append(with_created_at(new_facts, load_date))


def load_channel_facts(
    mart: Mart,
    staged_channels: DataFrame,
    load_date: date,
    parents: ParentTables | None = None,
) -> None:
    """Insert a fact for each channel that has none yet, using its first valid row."""
    candidates = build_channel_fact_candidates(mart, staged_channels, parents)
    # Legacy loads may have left any number of duplicate rows per channel.
    existing_keys = mart.channel_facts.keys_for(
        staged_channels, ["channel_id"]
    ).distinct()
    new_candidates = replace(
        candidates,
        rows=anti_join(
            candidates.rows, hint_shuffle_join(existing_keys), ["channel_id"]
        ),
    )
    new_facts = with_date_key(
        new_candidates.one_per("channel_id", first_per_key), mart.dates.read()
    )
    mart.channel_facts.append(with_created_at(new_facts, load_date))


def refresh_channel_facts(
    mart: Mart,
    staged_channels: DataFrame,
    load_date: date,
    parents: ParentTables | None = None,
) -> None:
    """Atomically upsert each staged channel's latest valid counts, replacing all its stored rows."""
    latest = build_channel_fact_candidates(mart, staged_channels, parents).one_per(
        "channel_id", last_per_key
    )
    updates = with_created_at(with_date_key(latest, mart.dates.read()), load_date)
    mart.channel_facts.replace(
        upsert(mart.channel_facts.read(), updates, ["channel_id"])
    )
