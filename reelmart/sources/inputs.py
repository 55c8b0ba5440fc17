"""Input tables for jobs and reports."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.types import StructType

from reelmart import schemas
from reelmart.operators.joins import lookup_join
from reelmart.operators.picking import first_per_key, last_per_key
from reelmart.schemas import STAGING_ORDER
from reelmart.session import ensure_min_partitions
from reelmart.sources.files import is_file, glob_paths
from reelmart.sources.responses import ResponseKind, filter_valid_items, checked_items
from reelmart.sources.table import Table
from reelmart.sources.warehouse import Mart, Staged, Staging, in_batches

# Malformed response bodies are expected, but a malformed JSONL line means the file is corrupt,
# so fail instead of reading it as nulls.
_JSONL_READ_OPTIONS = {"format": "json", "mode": "FAILFAST", "timeZone": "UTC"}
# Maps each mart table to the input that seeds it with rows from a previous mart.
_PRIOR_INPUT_NAMES = {
    "dim_channel": "prior_channels",
    "dim_date": "prior_dates",
    "dim_language": "prior_languages",
    "dim_query": "prior_queries",
    "dim_video": "prior_videos",
    "dim_video_query": "prior_video_queries",
    "fact_video_stat": "prior_video_stats",
    "fact_channel_stat": "prior_channel_stats",
    "run_log": "run_log",
}


def read_topic_settings(spark: SparkSession, path: str) -> DataFrame:
    """Read topics from the ``queries`` array of a JSON settings file, failing if it is malformed."""
    settings_df = spark.read.json(
        path, "queries array<string>", multiLine=True, mode="FAILFAST"
    )
    return settings_df.select(explode("queries").alias("query_text"))


class Inputs:
    """Reader for a directory of tables named ``<table>.parquet`` or ``<table>.jsonl``.

    Each table is a file or a directory. Staging and mart tables written by this library take
    precedence when present, so every report can also run on job output. The run log and prior
    tables are read as empty if missing, as they are before the first run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, topics_file: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._topics_file = topics_file
        self._staging = Staging(spark, folder)
        self._mart = Mart(spark, folder)

    def location(self, name: str) -> dict[str, str]:
        """Return the path, format and options for loading a table in batch or streaming mode."""
        if glob_paths(self.spark, self.folder, f"{name}.jsonl"):
            return {"path": f"{self.folder}/{name}.jsonl", **_JSONL_READ_OPTIONS}
        return {"path": f"{self.folder}/{name}.parquet", "format": "parquet"}

    def has(self, name: str) -> bool:
        """Return whether an externally written table with this name exists."""
        return bool(glob_paths(self.spark, self.folder, f"{name}.{{parquet,jsonl}}"))

    def is_single_file(self, name: str) -> bool:
        """Return whether a table is a single file rather than a landing directory."""
        return is_file(self.spark, self.location(name)["path"])

    def responses(
        self, kind: ResponseKind, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read responses of one kind for the given runs (default: all), including redeliveries."""
        responses_df = self._read(kind.table, kind.schema)
        return (
            responses_df
            if batch_ids is None
            else responses_df.filter(in_batches(batch_ids))
        )

    def checked_items(
        self, kind: ResponseKind, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the valid and invalid response items for the given runs (default: all)."""
        return checked_items(
            ensure_min_partitions(self.responses(kind, batch_ids)), kind
        )

    def items(self, kind: ResponseKind) -> DataFrame:
        """Return the typed, valid items from all responses of one kind."""
        return filter_valid_items(self.checked_items(kind))

    @cached_property
    def topics(self) -> DataFrame:
        """Distinct configured topics, with no case, whitespace or Unicode normalization."""
        if self._topics_file:
            topics_df = read_topic_settings(self.spark, self._topics_file)
        else:
            topics_df = self._read("topics", schemas.TOPICS)
        return topics_df.filter(col("query_text").isNotNull()).distinct()

    @cached_property
    def search_candidates(self) -> DataFrame:
        return self._read("search_candidates", schemas.SEARCH_CANDIDATES)

    @cached_property
    def takedown_channels(self) -> DataFrame:
        """Distinct channels to erase. ID matching is case- and whitespace-sensitive."""
        return (
            self._read("takedown_channels", schemas.TAKEDOWN_CHANNELS)
            .dropna()
            .distinct()
        )

    @cached_property
    def run_log(self) -> DataFrame:
        return self.prior(self._mart.run_log)

    @cached_property
    def staged_videos(self) -> DataFrame:
        return self._read("staged_videos", schemas.STAGED_VIDEOS, self._staging.videos)

    @cached_property
    def staged_channels(self) -> DataFrame:
        return self._read(
            "staged_channels", schemas.STAGED_CHANNELS, self._staging.channels
        )

    @cached_property
    def staged_pairs(self) -> DataFrame:
        return self._read("staged_queries", schemas.STAGED_PAIRS, self._staging.pairs)

    @property
    def staged(self) -> Staged:
        return Staged(self.staged_videos, self.staged_channels, self.staged_pairs)

    @cached_property
    def prior_channels(self) -> DataFrame:
        return self.prior(self._mart.channels)

    @cached_property
    def prior_dates(self) -> DataFrame:
        return self.prior(self._mart.dates)

    @cached_property
    def prior_channel_facts(self) -> DataFrame:
        return self.prior(self._mart.channel_facts)

    def has_prior(self, table: Table) -> bool:
        """Return whether prior data exists for a mart table. Raise if the directory is empty."""
        if not glob_paths(self.spark, self.folder, "*"):
            raise FileNotFoundError(f"there are no tables in {self.folder}")
        return (
            self.has(_PRIOR_INPUT_NAMES[table.name])
            or self._mart.table(table.name).exists()
        )

    def prior(self, table: Table) -> DataFrame:
        """Read the prior rows of a mart table, or an empty DataFrame if there are none."""
        stored_table = self._mart.table(table.name)
        if not self.has_prior(table):
            return stored_table.read()
        return self._read(
            _PRIOR_INPUT_NAMES[table.name], stored_table.schema, stored_table
        )

    def distinct_pairs(self) -> DataFrame:
        """Return the distinct topic-video pairs staged across all runs."""
        return self.staged_pairs.select("query_text", "video_id").distinct()

    def first_videos(self, *columns: str) -> DataFrame:
        """Return the given columns from the earliest staged record for each video."""
        return first_per_key(self.staged_videos, ["video_id"], STAGING_ORDER, columns)

    def latest_videos(self, *columns: str) -> DataFrame:
        """Return the given columns from the latest staged record for each video."""
        return last_per_key(self.staged_videos, ["video_id"], STAGING_ORDER, columns)

    def latest_channels(self, *columns: str) -> DataFrame:
        """Return the given columns from the latest staged record for each channel."""
        return last_per_key(
            self.staged_channels, ["channel_id"], STAGING_ORDER, columns
        )

    def in_logged_runs(self, df: DataFrame) -> DataFrame:
        """Join to the run log, keeping rows from completed runs and adding their ``start_date``."""
        return lookup_join(df, self.run_log, ["batch_id"])

    def _read(
        self, name: str, schema: str | StructType, stored_table: Table | None = None
    ) -> DataFrame:
        if stored_table and stored_table.exists():
            return stored_table.read()
        return self.spark.read.load(schema=schema, **self.location(name))
