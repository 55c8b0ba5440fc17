"""Lookup and merge steps of the mart load, applied to staging and the prior mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reelmart.functions.times import calendar_parts, utc_day
from reelmart.operators.joins import anti_join, semi_join, union_by_name, upsert
from reelmart.operators.keys import find_new_members
from reelmart.plans.dimensions import (
    get_channel_updates,
    load_languages,
    load_topics,
    build_new_date_rows,
    with_date_key,
    with_language_key,
    with_topic_key,
)
from reelmart.plans.facts import with_created_at
from reelmart.plans.mart import create_tables, load_mart
from reelmart.schemas import CHANNEL_COUNT_COLUMNS, LANGUAGE_COLUMN, VIDEO_COUNT_COLUMNS
from reelmart.settings import DEFAULT_LOAD_DATE
from reelmart.sources.inputs import Inputs
from reelmart.sources.warehouse import Mart, filter_first_run


def new_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged channels that a load would insert into the dimension."""
    inputs = Inputs(spark, data_dir)
    updates = get_channel_updates(inputs.staged_channels)
    return anti_join(updates, inputs.prior_channels, ["channel_id"])


def existing_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged channels that a load would update in the dimension."""
    inputs = Inputs(spark, data_dir)
    updates = get_channel_updates(inputs.staged_channels)
    return semi_join(updates, inputs.prior_channels, ["channel_id"])


def update_from_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the text columns of existing channels with staged values, including nulls."""
    prior_channels = Inputs(spark, data_dir).prior_channels
    return upsert(prior_channels, existing_channels(spark, data_dir), ["channel_id"])


def replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each staged channel's latest counts into the prior channel facts."""
    inputs = Inputs(spark, data_dir)
    prior_counts = inputs.prior_channel_facts.select(
        "channel_id", *CHANNEL_COUNT_COLUMNS
    )
    return upsert(
        prior_counts, inputs.latest_channels(*CHANNEL_COUNT_COLUMNS), ["channel_id"]
    )


def anti_join_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic-video pairs that later runs add to the first run's bridge table."""
    inputs = Inputs(spark, data_dir)
    first_run_pairs = filter_first_run(inputs.staged_pairs).distinct()
    return anti_join(
        inputs.distinct_pairs(), first_run_pairs, ["query_text", "video_id"]
    )


def anti_join_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the languages first seen after the first run, using a null-safe comparison."""
    videos = Inputs(spark, data_dir).staged_videos
    return find_new_members(
        videos,
        filter_first_run(videos).select(LANGUAGE_COLUMN).distinct(),
        LANGUAGE_COLUMN,
    )


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct languages (including null) and topics in staging."""
    inputs = Inputs(spark, data_dir)
    languages = inputs.staged_videos.select(lit("language"), LANGUAGE_COLUMN)
    topics = inputs.staged_pairs.select(lit("topic"), "query_text")
    return languages.union(topics).toDF("dimension_name", "member_text").distinct()


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's first-seen UTC publication date with its year, month and day."""
    videos = Inputs(spark, data_dir).first_videos("published_at")
    dates = videos.select("video_id", utc_day("published_at").alias("full_date"))
    return dates.withColumns(calendar_parts("full_date"))


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to new staged channel dates, continuing from the prior dimension."""
    inputs = Inputs(spark, data_dir)
    sources = {"channels": inputs.staged_channels}
    return build_new_date_rows(
        sources, inputs.prior_dates, inputs.prior_channel_facts
    ).drop("origin")


def lookup_language_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each video's key in a newly loaded language dimension; null if rejected."""
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark)
    load_languages(mart, inputs.staged_videos)
    return with_language_key(
        inputs.first_videos(LANGUAGE_COLUMN), mart.languages.read()
    )


def lookup_query_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged topic-video pair's key in a newly loaded topic dimension."""
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark)
    load_topics(mart, inputs.staged_pairs)
    return with_topic_key(inputs.distinct_pairs(), mart.topics.read())


def lookup_video_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each video's publication date in the prior dimension, dropping unmatched videos."""
    inputs = Inputs(spark, data_dir)
    joined = with_date_key(inputs.first_videos("published_at"), inputs.prior_dates)
    return joined.select("video_id", "full_date", "date_id")


def lookup_channel_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged channel's creation date key in the prior dimension; null if unmatched."""
    inputs = Inputs(spark, data_dir)
    joined = with_date_key(
        inputs.latest_channels("published_at"), inputs.prior_dates, "left"
    )
    return joined.select("channel_id", "full_date", "date_id")


def stamp_load_date(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return each video's first-seen counts with the load date added."""
    return with_created_at(
        Inputs(spark, data_dir).first_videos(*VIDEO_COUNT_COLUMNS), load_date
    )


def persist_mart(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Write the loaded star schema and the run log, and return each table's row count."""
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    tables = (*mart.star, mart.run_log)
    create_tables(mart, inputs, tables)
    load_mart(mart, inputs.staged, load_date)
    return union_by_name(
        table.read().agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in tables
    )
