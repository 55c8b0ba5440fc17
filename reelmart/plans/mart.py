"""Load staged rows into the full star schema, dimensions first.

There is no cross-table transaction. Instead, each loader inserts only the rows missing from its
table, so a load interrupted at any point can be completed by rerunning it.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from reelmart.operators.constraints import ParentTables
from reelmart.operators.joins import lookup_join
from reelmart.plans.admission import (
    build_dimension_candidates,
    build_fact_candidates,
    deduplicate_staged,
    quarantine,
    resolve_parents,
)
from reelmart.plans.dimensions import (
    load_channels,
    load_dates,
    load_topics,
    load_videos,
)
from reelmart.plans.facts import (
    load_bridge,
    load_channel_facts,
    load_video_facts,
    refresh_channel_facts,
)
from reelmart.schemas import LANGUAGE_COLUMN, VIDEO_COUNT_COLUMNS
from reelmart.session import run_concurrently
from reelmart.settings import DEFAULT_LOAD_DATE
from reelmart.sources.inputs import Inputs
from reelmart.sources.table import Table
from reelmart.sources.warehouse import Mart, Staged


def create_tables(
    mart: Mart, prior: Inputs | None = None, tables: Sequence[Table] | None = None
) -> None:
    """Create any of ``tables`` (by default the whole star schema) that do not exist yet.

    If ``prior`` has legacy mart rows for a table, it is seeded with them, preserving their keys.
    """

    def create_table(table: Table) -> None:
        table.create(prior.prior(table) if prior and prior.has_prior(table) else None)

    missing_tables = [table for table in tables or mart.star if not table.exists()]
    run_concurrently(
        mart.spark, *(partial(create_table, table) for table in missing_tables)
    )


def load_dimensions(
    mart: Mart,
    staged: Staged,
    parents: ParentTables | None = None,
    deduplicated: Staged | None = None,
) -> None:
    """Load the five dimensions. Rejected rows are quarantined by ``load_mart``.

    If ``deduplicated`` provides the rows' first occurrences, only text attributes are read from
    ``staged`` itself.
    """
    deduplicated = deduplicated or staged
    run_concurrently(
        mart.spark,
        partial(load_channels, mart, staged.channels),
        partial(load_videos, mart, staged.videos, parents, deduplicated.videos),
        partial(load_topics, mart, deduplicated.pairs),
        partial(
            load_dates, mart, channels=deduplicated.channels, videos=deduplicated.videos
        ),
    )


def load_mart(
    mart: Mart,
    staged: Staged,
    load_date: date,
    refresh_channel_counts: bool = False,
    many_runs: bool = False,
) -> None:
    """Load staged rows into all eight tables and quarantine the rows that any table rejects.

    The same videos, channels and pairs recur across runs. With ``many_runs``, they are deduplicated
    once up front for the steps that do not need the duplicates. The result is the same either way.
    """
    deduplicated = deduplicate_staged(staged) if many_runs else staged
    if refresh_channel_counts:
        load_channel_counts = partial(refresh_channel_facts, mart, staged.channels)
    else:
        load_channel_counts = partial(load_channel_facts, mart, deduplicated.channels)
    parents = resolve_parents(mart, deduplicated)
    load_dimensions(mart, staged, parents, deduplicated)
    candidates = [
        *build_dimension_candidates(mart, staged),
        *build_fact_candidates(mart, staged, parents),
    ]
    run_concurrently(
        mart.spark,
        partial(load_bridge, mart, deduplicated.pairs, parents),
        partial(load_video_facts, mart, deduplicated.videos, load_date, parents),
        partial(load_channel_counts, load_date, parents),
        partial(quarantine, mart, *candidates),
    )


def build_mart(
    inputs: Inputs, mart_dir: str | None = None, load_date: date = DEFAULT_LOAD_DATE
) -> Mart:
    """Seed a mart from the prior tables, load all staged rows into it, and return it."""
    mart = Mart(inputs.spark, mart_dir)
    create_tables(mart, inputs)
    load_mart(mart, inputs.staged, load_date)
    return mart


def with_published_date(facts: DataFrame, mart: Mart) -> DataFrame:
    """Add ``published_date`` by looking up each fact's date key in the date dimension."""
    dates = mart.dates.read().select(
        "date_id", col("full_date").alias("published_date")
    )
    return lookup_join(facts, dates, ["date_id"], "left")


def build_video_overview(mart: Mart) -> DataFrame:
    """Return each video with its language, channel, published date, counts and number of topics."""
    topic_counts = (
        mart.bridge.read().groupBy("video_id").agg(count("*").alias("topic_count"))
    )
    videos = mart.videos.read().join(mart.video_facts.read(), "video_id", "left")
    videos = lookup_join(
        videos.join(topic_counts, "video_id", "left"),
        mart.languages.read(),
        ["lang_id"],
    )
    videos = lookup_join(videos, mart.channels.read(), ["channel_id"], "left")
    return with_published_date(videos, mart).select(
        "video_id",
        "video_title",
        LANGUAGE_COLUMN,
        "channel_id",
        "channel_title",
        "published_date",
        *VIDEO_COUNT_COLUMNS,
        zeroifnull("topic_count").alias("topic_count"),
    )


def build_topic_videos(mart: Mart) -> DataFrame:
    """Return each bridge pair joined to its topic, its video and the video's fact, if any."""
    videos = mart.videos.read().join(mart.video_facts.read(), "video_id", "left")
    videos = lookup_join(videos, mart.languages.read(), ["lang_id"])
    pairs = lookup_join(
        mart.bridge.read().drop("batch_id"), mart.topics.read(), ["query_id"]
    )
    return lookup_join(pairs, videos, ["video_id"])


def refresh_mart(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load all staged rows into a mart seeded from the prior tables, and return its videos.

    Each video has its language, its number of topics and its first-seen channel, date and counts,
    which are null if no staged row was valid for the fact table. New facts are stamped with
    ``load_date``. The job is idempotent for a given ``mart_dir``.
    """
    return build_video_overview(
        build_mart(Inputs(spark, data_dir), mart_dir, load_date)
    )


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Simulate a load interrupted after the dimensions, then resume from the stored tables alone.

    Returns the fact row count per channel, to verify that no facts were lost or duplicated.
    """
    inputs = Inputs(spark, data_dir)
    interrupted_mart = Mart(spark, mart_dir)
    create_tables(interrupted_mart, inputs)
    load_dimensions(interrupted_mart, inputs.staged)

    mart = Mart(spark, interrupted_mart.folder)
    load_mart(mart, inputs.staged, load_date, many_runs=True)
    fact_counts = (
        mart.channel_facts.read()
        .groupBy("channel_id")
        .agg(count("*").alias("fact_rows"))
    )
    channels = mart.channels.read().join(fact_counts, "channel_id", "left")
    return channels.select(
        "channel_id", "channel_title", zeroifnull("fact_rows").alias("fact_rows")
    )
