"""Jobs that load a single mart table, along with its parent tables, and return its contents.

Each job loads into the mart at ``mart_dir``, or into a new mart if none is given. Tables without
prior rows are built as they would be in production: an initial load of the first run, then an
incremental load of all staged data. ``load_no`` identifies the load that inserted a row.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.text import flatten_tags
from reelmart.operators.joins import lookup_join
from reelmart.plans.admission import (
    build_channel_fact_candidates,
    build_channel_candidates,
    build_language_candidates,
    build_pair_candidates,
    build_video_fact_candidates,
    build_video_candidates,
    quarantine,
)
from reelmart.plans.dimensions import (
    load_channels,
    load_dates,
    load_languages,
    load_topics,
    load_videos,
)
from reelmart.plans.facts import (
    load_bridge,
    load_channel_facts,
    load_video_facts,
    refresh_channel_facts,
)
from reelmart.plans.mart import create_tables, with_published_date
from reelmart.schemas import CHANNEL_COUNT_COLUMNS, LANGUAGE_COLUMN, VIDEO_COUNT_COLUMNS
from reelmart.session import meanwhile, run_concurrently
from reelmart.settings import DEFAULT_LOAD_DATE
from reelmart.sources.inputs import Inputs
from reelmart.sources.warehouse import Mart, filter_first_run


def load_dim_channel(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Upsert the staged channels into the prior channel dimension.

    Each channel takes the text columns of its latest valid row, even if they are null. Channels that
    were not staged are unchanged, and invalid rows are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    mart.channels.create(inputs.prior_channels)
    with meanwhile(
        spark,
        partial(
            quarantine, mart, build_channel_candidates(mart, inputs.staged_channels)
        ),
    ):
        load_channels(mart, inputs.staged_channels)
    return mart.channels.read()


def load_dim_date(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Extend the prior date dimension from channels, then videos; ``origin`` records the source.

    The dimension is sparse: each UTC publication date is inserted once and gaps are not filled. Prior
    rows are unchanged, including duplicate dates.
    """
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    mart.dates.create(inputs.prior_dates)
    load_dates(mart, channels=inputs.staged_channels, videos=inputs.staged_videos)
    return mart.dates.read().fillna({"origin": "prior"})


def load_dim_language(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Build the language dimension, including a single member for the unknown language.

    The unknown member ensures every video has a language key. Spellings are not normalized, and
    values over the length limit are quarantined.
    """
    videos = Inputs(spark, data_dir).staged_videos
    mart = Mart(spark, mart_dir)
    with meanwhile(
        spark, partial(quarantine, mart, build_language_candidates(mart, videos))
    ):
        load_languages(mart, filter_first_run(videos))
        load_languages(mart, videos)
    return mart.languages.read_numbered()


def load_dim_query(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Build the topic dimension from the staged pairs.

    Every distinct spelling in the pairs becomes a member, even if it is no longer in the topic list.
    """
    pairs = Inputs(spark, data_dir).staged_pairs
    mart = Mart(spark, mart_dir)
    load_topics(mart, filter_first_run(pairs))
    load_topics(mart, pairs)
    return mart.topics.read_numbered()


def load_dim_video(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Build the insert-only video dimension and return each video with its language and tags.

    Each video is inserted from its first valid row. Later edits are ignored here and reported by
    ``video_edit_log``.
    """
    videos = Inputs(spark, data_dir).staged_videos
    mart = Mart(spark, mart_dir)
    with meanwhile(
        spark, partial(quarantine, mart, build_video_candidates(mart, videos))
    ):
        load_videos(mart, filter_first_run(videos))
        load_videos(mart, videos)
    return lookup_join(
        mart.videos.read_numbered(), mart.languages.read(), ["lang_id"]
    ).select(
        "video_id",
        "video_title",
        "video_description",
        LANGUAGE_COLUMN,
        "video_duration",
        *flatten_tags("tags"),
        "load_no",
    )


def load_video_query_bridge(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Build the bridge table between the fully loaded video and topic dimensions.

    Each pair is inserted once and retained. Pairs whose video is not in the dimension are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    pairs = inputs.staged_pairs
    run_concurrently(
        spark,
        partial(load_videos, mart, inputs.staged_videos),
        partial(load_topics, mart, pairs),
    )
    with meanwhile(
        spark, partial(quarantine, mart, build_pair_candidates(mart, pairs))
    ):
        load_bridge(mart, filter_first_run(pairs))
        load_bridge(mart, pairs)
    bridge = lookup_join(mart.bridge.read_numbered(), mart.topics.read(), ["query_id"])
    return bridge.select("video_id", "query_text", "load_no")


def load_fact_video_stat(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Build the video fact table: the first run a day before ``load_date``, the rest on that date.

    Each video gets one fact, from its first row with a publication date, views, likes and both parent
    rows. Later counts never overwrite it.
    """
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    videos = inputs.staged_videos
    create_tables(mart, inputs, [mart.channels, mart.dates])
    run_concurrently(
        spark,
        partial(load_channels, mart, inputs.staged_channels),
        partial(load_videos, mart, videos),
        partial(load_dates, mart, videos=videos),
    )
    with meanwhile(
        spark, partial(quarantine, mart, build_video_fact_candidates(mart, videos))
    ):
        load_video_facts(mart, filter_first_run(videos), load_date - timedelta(days=1))
        load_video_facts(mart, videos, load_date)
    facts = with_published_date(mart.video_facts.read(), mart)
    return facts.select(
        "video_id", "channel_id", "published_date", *VIDEO_COUNT_COLUMNS, "created_at"
    )


def load_fact_channel_stat(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Append the first-seen counts of new channels to the prior channel fact table.

    Channels that already have a row are skipped. ``published_date`` is the channel's creation date,
    and is null when an older fact's date key has no match in the date dimension.
    """
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    return _build_channel_fact(inputs, mart, load_channel_facts, load_date)


def replace_channel_stats(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Replace each staged channel's rows in the prior channel fact table with its latest counts.

    Use this for marts that need current rather than first-seen counts. The old table stays readable
    until the new one is fully written.
    """
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark, mart_dir)
    return _build_channel_fact(inputs, mart, refresh_channel_facts, load_date)


def _build_channel_fact(
    inputs: Inputs,
    mart: Mart,
    load_facts: Callable[[Mart, DataFrame, date], None],
    load_date: date,
) -> DataFrame:
    channels = inputs.staged_channels
    create_tables(mart, inputs, [mart.channels, mart.dates, mart.channel_facts])
    run_concurrently(
        inputs.spark,
        partial(load_channels, mart, channels),
        partial(load_dates, mart, channels=channels),
    )
    with meanwhile(
        inputs.spark,
        partial(quarantine, mart, build_channel_fact_candidates(mart, channels)),
    ):
        load_facts(mart, channels, load_date)
    facts = with_published_date(mart.channel_facts.read(), mart)
    return facts.select(
        "channel_id", "published_date", *CHANNEL_COUNT_COLUMNS, "created_at"
    )
