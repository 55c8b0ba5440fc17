"""Table definitions for the warehouse layers. Staging and the mart may share a directory."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmart import schemas
from reelmart.session import new_scratch_path
from reelmart.sources.responses import ITEM_ORDER
from reelmart.sources.table import KeyedTable, Table


class Staged(NamedTuple):
    """DataFrames matching the schemas of the three staging tables."""

    videos: DataFrame
    channels: DataFrame
    pairs: DataFrame

    def of_batches(self, batch_ids: Sequence[int] | None) -> "Staged":
        """Filter to the given runs, or keep all rows if ``batch_ids`` is None."""
        if batch_ids is None:
            return self
        return Staged(*(df.filter(in_batches(batch_ids)) for df in self))


def collect_batch_ids(df: DataFrame) -> list[int]:
    """Return the sorted, distinct batch IDs. Only one value per run is collected to the driver."""
    return sorted(row.batch_id for row in df.select("batch_id").distinct().collect())


def in_batches(batch_ids: Sequence[int]) -> Column:
    """Build a ``batch_id`` predicate that allows partition pruning."""
    return col("batch_id").isin(*batch_ids)


def filter_first_run(df: DataFrame) -> DataFrame:
    """Return the rows of the earliest run, identified by the lowest ``batch_id``."""
    return df.filter(col("batch_id") == df.agg(F.min("batch_id")).first()[0])


class Layer:
    """A group of tables stored in one directory, which defaults to a new shared scratch path."""

    def __init__(
        self, spark: SparkSession, folder: str | None, scratch_prefix: str
    ) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, scratch_prefix)

    @property
    def tables(self) -> list[Table]:
        return [member for member in vars(self).values() if isinstance(member, Table)]

    def table(self, name: str) -> Table:
        return {table.name: table for table in self.tables}[name]

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for table in self.tables:
            table.read().createOrReplaceTempView(table.name)


class Staging(Layer):
    """Staging tables for the data collected by each run, partitioned by ``batch_id``."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder, "staging")
        partitioned_table = partial(
            Table, spark, self.folder, partition_by=["batch_id"]
        )
        self.videos = partitioned_table("staged_videos", schemas.STAGED_VIDEOS)
        self.channels = partitioned_table("staged_channels", schemas.STAGED_CHANNELS)
        self.pairs = partitioned_table("staged_queries", schemas.STAGED_PAIRS)
        self.hits = partitioned_table("staged_hits", schemas.STAGED_HITS)
        self.rejects = partitioned_table(
            "rejected_responses", schemas.REJECTED_RESPONSES
        )
        self.started_runs = Table(spark, self.folder, "started_runs", schemas.RUN_LOG)
        keyed_table = partial(KeyedTable, spark, self.folder, order=ITEM_ORDER)
        self.parsed_videos = keyed_table(
            "parsed_videos", schemas.PARSED_VIDEOS, ["video_id"]
        )
        self.parsed_channels = keyed_table(
            "parsed_channels", schemas.PARSED_CHANNELS, ["channel_id"]
        )
        self.pending_hits = Table(
            spark, self.folder, "pending_hits", schemas.PENDING_HITS
        )

    @property
    def staged_tables(self) -> tuple[Table, Table, Table]:
        """The three source tables for the mart load, in ``Staged`` field order."""
        return self.videos, self.channels, self.pairs

    def read(self, batch_ids: Sequence[int] | None = None) -> Staged:
        """Read the staged rows for the given runs (default: all)."""
        return Staged(*(table.read() for table in self.staged_tables)).of_batches(
            batch_ids
        )


class Mart(Layer):
    """The star schema, plus its history tables, run log and rejected rows."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder, "mart")
        table = partial(Table, spark, self.folder)
        keyed_table = partial(KeyedTable, spark, self.folder)
        # Keep the most recently staged attributes, even if runs are loaded out of order.
        self.channels = keyed_table(
            "dim_channel",
            schemas.DIM_CHANNEL,
            key=["channel_id"],
            order=[*schemas.STAGING_ORDER, "load_no"],
            hidden="batch_id bigint, row_id bigint",
        )
        self.dates = table("dim_date", schemas.DIM_DATE)
        self.languages = table("dim_language", schemas.DIM_LANGUAGE)
        self.topics = table("dim_query", schemas.DIM_QUERY)
        self.videos = table("dim_video", schemas.DIM_VIDEO)
        self.bridge = table("dim_video_query", schemas.DIM_VIDEO_QUERY)
        self.video_facts = table("fact_video_stat", schemas.FACT_VIDEO_STAT)
        self.channel_facts = table("fact_channel_stat", schemas.FACT_CHANNEL_STAT)
        self.channel_versions = table(
            "dim_channel_version", schemas.DIM_CHANNEL_VERSION
        )
        self.daily_subscribers = table("fact_channel_day", schemas.FACT_CHANNEL_DAY)
        self.video_snapshots = keyed_table(
            "fact_video_run",
            schemas.FACT_VIDEO_RUN,
            key=["video_id", "batch_id"],
            order=["row_id"],
            hidden="row_id bigint",
        )
        self.run_log = table("run_log", schemas.RUN_LOG)
        self.rejects = table("rejected_rows", schemas.REJECTED_ROWS)
        self.erasures = table("erasure_log", schemas.ERASURE_LOG)

    @property
    def star(self) -> tuple[Table, ...]:
        """The star schema tables: five dimensions, one bridge table and two fact tables."""
        dimensions = (
            self.channels,
            self.dates,
            self.languages,
            self.topics,
            self.videos,
        )
        return (*dimensions, self.bridge, self.video_facts, self.channel_facts)

    def existing(self) -> Self:
        """Return this mart, or raise ``FileNotFoundError`` if no star schema table exists."""
        if not any(table.exists() for table in self.star):
            raise FileNotFoundError(f"there is no mart in {self.folder}")
        return self


class Streams(Layer):
    """Output and state tables for the streaming jobs that monitor responses."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder, "stream")
        table = partial(Table, spark, self.folder)
        keyed_table = partial(KeyedTable, spark, self.folder)
        self.alerts = table("new_video_alerts", schemas.NEW_VIDEO_ALERTS)
        self.video_stats = keyed_table("video_stats", schemas.VIDEO_STATS, ["video_id"])
        self.response_sizes = table("response_sizes", schemas.RESPONSE_SIZES)
        self.health = keyed_table(
            "response_health", schemas.RESPONSE_HEALTH, ["source", "window_start"]
        )
        self.channels = keyed_table(
            "dim_channel_current",
            schemas.DIM_CHANNEL_CURRENT,
            ["channel_id"],
            ITEM_ORDER,
        )
        self.readings = table("subscriber_readings", schemas.SUBSCRIBER_READINGS)
        self.crossings = keyed_table(
            "subscriber_crossings", schemas.SUBSCRIBER_CROSSINGS, ["channel_id", "hour"]
        )
        self.matchable_items = table("matchable_items", schemas.MATCHABLE_ITEMS)
        self.matches = table("hit_matches", schemas.HIT_MATCHES)


LAYERS = (Staging, Mart, Streams)
