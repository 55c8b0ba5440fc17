"""Video and channel details parsed from API responses, used to enrich a run's search hits."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from reelmart.operators.joins import hint_shuffle_join, union_by_name
from reelmart.plans.selection import (
    ANY_RUN,
    SAME_RUN,
    get_listed_topic_hits,
    filter_by_min_subscribers,
)
from reelmart.plans.staging import quarantine_responses
from reelmart.session import materialize, run_concurrently, ensure_min_partitions
from reelmart.sources.arrivals import for_each_micro_batch, response_stream
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import (
    DETAIL_KINDS,
    ITEM_KEY,
    ResponseKind,
    filter_valid_items,
    checked_items,
    get_latest_items,
    rejected,
)
from reelmart.sources.table import KeyedTable
from reelmart.sources.warehouse import Staged, Staging, collect_batch_ids

# Maps distinct ids to their latest valid items.
DetailsFetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Details:
    """The latest valid items, fetched by id so that cost scales with the run, not the full history.

    ``rejects`` holds the response bodies and items that failed parsing and are pending quarantine.
    """

    fetch_videos: DetailsFetcher
    fetch_channels: DetailsFetcher
    within: Sequence[str]
    rejects: Sequence[DataFrame]

    def videos_of(self, df: DataFrame) -> DataFrame:
        return self.fetch_videos(df.select("video_id", *self.within).distinct())

    def channels_of(self, df: DataFrame) -> DataFrame:
        return self.fetch_channels(df.select("channel_id", *self.within).distinct())

    def for_pairs(self, pairs: DataFrame) -> Staged:
        """Return ``pairs`` together with the details of their videos and those videos' channels.

        ``pairs`` is read several times. An id with no response has no details, but its pair is kept.
        """
        videos = self.videos_of(pairs)
        return Staged(videos, self.channels_of(videos), pairs)

    def quarantine(self, staging: Staging) -> None:
        if self.rejects:
            quarantine_responses(staging, union_by_name(self.rejects))


@dataclass(frozen=True)
class RunDetails(Details):
    """Details scoped per run. ``channels`` holds all of the runs' valid channels, not filtered by id."""

    channels: DataFrame

    def kept_pairs(
        self, search_items: DataFrame, topics: DataFrame, min_subscribers: int
    ) -> DataFrame:
        """Return each run's distinct first-page topic-video pairs that meet ``min_subscribers``."""
        hits = get_listed_topic_hits(search_items, topics)
        eligible_hits = filter_by_min_subscribers(
            hits, self.channels, self.within, min_subscribers
        )
        return materialize(
            eligible_hits.select("batch_id", "query_text", "video_id").distinct()
        )


def get_details_per_run(
    inputs: Inputs, batch_ids: Sequence[int] | None = None
) -> RunDetails:
    """Parse the detail responses of each given run, or of every landed run by default."""

    def parse(kind: ResponseKind) -> DataFrame:
        return _parse_responses(inputs.responses(kind, batch_ids), kind, SAME_RUN)

    videos, channels = run_concurrently(
        inputs.spark, *(partial(parse, kind) for kind in DETAIL_KINDS)
    )
    fetchers = _make_fetcher(videos), _make_fetcher(channels)
    rejects = list(map(rejected, (videos, channels), DETAIL_KINDS))
    return RunDetails(*fetchers, SAME_RUN, rejects, filter_valid_items(channels))


def latest_details(inputs: Inputs, staging: Staging) -> Details:
    """Return the latest details across all landed responses.

    Parsed items are persisted in staging, so a landing directory is processed incrementally: only
    new files are parsed, and their rejects are quarantined immediately. A single-file input may
    have been overwritten, so it is parsed in full.
    """
    rejects, quarantine_lock = [], Lock()

    def process_micro_batch(
        kind: ResponseKind, parsed_table: KeyedTable, batch_df: DataFrame
    ) -> None:
        parsed = _parse_responses(batch_df, kind, ANY_RUN)
        with quarantine_lock:
            quarantine_responses(
                staging, rejected(parsed, kind), collect_batch_ids(parsed)
            )
        parsed_table.upsert(filter_valid_items(parsed))

    def refresh_details(kind: ResponseKind, parsed_table: KeyedTable) -> DetailsFetcher:
        if inputs.is_single_file(kind.table):
            parsed = _parse_responses(inputs.responses(kind), kind, ANY_RUN)
            rejects.append(rejected(parsed, kind))
            return _make_fetcher(parsed)
        stream = response_stream(inputs, kind, staging.folder, arrivals=1)
        for_each_micro_batch(
            stream,
            partial(process_micro_batch, kind, parsed_table),
            staging.folder,
            parsed_table.name,
        )
        return parsed_table.read_for

    targets = zip(DETAIL_KINDS, (staging.parsed_videos, staging.parsed_channels))
    fetchers = run_concurrently(
        inputs.spark, *(partial(refresh_details, *target) for target in targets)
    )
    return Details(*fetchers, ANY_RUN, rejects)


def _parse_responses(
    responses: DataFrame, kind: ResponseKind, scope_cols: Sequence[str]
) -> DataFrame:
    # Give each reject a unique grouping key so that deduplication does not drop it.
    reject_key = when(col("faults") != "", struct(*ITEM_KEY))
    validated = checked_items(ensure_min_partitions(responses), kind).withColumn(
        "reject", reject_key
    )
    return materialize(
        get_latest_items(validated, [kind.id_column, *scope_cols, "reject"]).drop(
            "reject"
        )
    )


def _make_fetcher(parsed: DataFrame) -> DetailsFetcher:
    return lambda ids: filter_valid_items(parsed).join(
        hint_shuffle_join(ids), ids.columns, "left_semi"
    )
