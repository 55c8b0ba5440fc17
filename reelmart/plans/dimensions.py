"""Idempotent loaders and surrogate key lookups for the five dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnull, lit

from reelmart.functions.times import calendar_parts, utc_day
from reelmart.operators.constraints import ParentTables, filter_valid_rows
from reelmart.operators.joins import (
    lookup_join,
    lookup_join_on_date,
    lookup_join_null_safe,
    hint_shuffle_join,
    union_by_name,
)
from reelmart.operators.keys import (
    max_stored_value,
    find_new_members,
    assign_surrogate_keys,
)
from reelmart.operators.picking import first_per_key, last_per_key
from reelmart.plans.admission import build_language_candidates, build_video_candidates
from reelmart.rules import CHANNEL_RULES
from reelmart.schemas import CHANNEL_TEXT_COLUMNS, LANGUAGE_COLUMN, STAGING_ORDER
from reelmart.sources.warehouse import Mart


def get_channel_updates(
    staged_channels: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Return each channel's latest title and description among the rows that pass validation."""
    valid_rows = filter_valid_rows(staged_channels, CHANNEL_RULES)
    return last_per_key(
        valid_rows, ["channel_id"], STAGING_ORDER, [*CHANNEL_TEXT_COLUMNS, *also]
    )


def load_channels(mart: Mart, staged_channels: DataFrame) -> None:
    """Upsert channels (SCD Type 1). Later staged text overwrites earlier text, even with nulls."""
    mart.channels.upsert(get_channel_updates(staged_channels, also=STAGING_ORDER))


def build_new_date_rows(
    sources: Mapping[str, DataFrame], dates: DataFrame, *facts: DataFrame
) -> DataFrame:
    """Build the missing date dimension rows for the UTC dates of the sources' ``published_at``.

    A date's ``origin`` is the first source that contains it, and keys are assigned in source order.
    Orphaned keys in existing facts are not reused, as that would give those facts the wrong date.
    """
    source_dates = union_by_name(
        df.select(
            lit(source_index).alias("turn"), utc_day("published_at").alias("full_date")
        )
        for source_index, df in enumerate(sources.values())
    )
    distinct_dates = (
        source_dates.dropna().groupBy("full_date").agg(F.min("turn").alias("turn"))
    )
    new_dates = lookup_join_on_date(
        distinct_dates, dates, "full_date", "left_anti"
    ).select("turn", "full_date")
    # The predicate is pushed down to the scans, which skip fact files that have no higher key.
    facts_above_max_key = (
        table.filter(col("date_id") > max_stored_value(dates, "date_id"))
        for table in facts
    )
    used_keys = union_by_name(
        table.select("date_id") for table in (dates, *facts_above_max_key)
    )
    # Dates have low cardinality, so a single partition can assign ordered keys without gaps.
    new_rows = assign_surrogate_keys(new_dates, "date_id", used_keys, lanes=1)
    origin = get(lit(list(sources)), "turn")
    return new_rows.withColumns({**calendar_parts("full_date"), "origin": origin}).drop(
        "turn"
    )


def load_dates(mart: Mart, **sources: DataFrame) -> None:
    """Insert new dates from DataFrames with a ``published_at`` column, passed by source name."""
    legacy_facts = mart.video_facts.read().filter(isnull("batch_id"))
    mart.dates.append(
        build_new_date_rows(
            sources, mart.dates.read(), mart.channel_facts.read(), legacy_facts
        )
    )


def load_languages(mart: Mart, staged_videos: DataFrame) -> None:
    """Insert new languages. A null (unknown) language also gets a dimension row."""
    existing = mart.languages.read()
    new_languages = find_new_members(
        build_language_candidates(mart, staged_videos).admitted(),
        existing,
        LANGUAGE_COLUMN,
    )
    mart.languages.append(assign_surrogate_keys(new_languages, "lang_id", existing))


def load_topics(mart: Mart, staged_pairs: DataFrame) -> None:
    """Insert new topics. A topic that never had a staged search hit gets no dimension row."""
    existing = mart.topics.read()
    new_topics = find_new_members(
        staged_pairs, hint_shuffle_join(existing), "query_text"
    )
    mart.topics.append(assign_surrogate_keys(new_topics, "query_id", existing))


def load_videos(
    mart: Mart,
    staged_videos: DataFrame,
    parents: ParentTables | None = None,
    firsts: DataFrame | None = None,
) -> None:
    """Load languages, then insert new videos as first staged. Later changes are ignored (SCD Type 0).

    If given, ``parents`` (resolved for these rows) identifies the new videos, and ``firsts`` (the
    deduplicated first-seen rows) supplies the languages.
    """
    load_languages(mart, staged_videos if firsts is None else firsts)
    new_ids = (
        parents["video_id"].filter("is_new").select("video_id") if parents else None
    )
    new_rows = mart.videos.missing_wide(staged_videos, "video_id", new_ids)
    new_videos = build_video_candidates(mart, new_rows).one_per(
        "video_id", first_per_key
    )
    mart.videos.append(with_language_key(new_videos, mart.languages.read()))


def with_language_key(df: DataFrame, languages: DataFrame) -> DataFrame:
    """Add ``lang_id`` with a null-safe lookup. Languages missing from the dimension get null."""
    return lookup_join_null_safe(df, languages, LANGUAGE_COLUMN, "left")


def with_topic_key(df: DataFrame, topics: DataFrame) -> DataFrame:
    """Add ``query_id`` by exact match on the topic text."""
    return lookup_join(df, hint_shuffle_join(topics), ["query_text"])


def get_date_key_lookup(dates: DataFrame) -> DataFrame:
    """Return the lowest ``date_id`` per date, since older loads may have stored duplicate dates."""
    return dates.groupBy("full_date").agg(F.min("date_id").alias("date_id"))


def with_date_key(df: DataFrame, dates: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``full_date``, the UTC date of ``published_at``, and its ``date_id``."""
    dated_df = df.withColumn("full_date", utc_day("published_at"))
    return lookup_join_on_date(dated_df, get_date_key_lookup(dates), "full_date", how)
