"""End-to-end pipeline runs, from search to the run log.

The run log is written last, so a failed run does not advance the watermark. The earlier steps are
idempotent, which makes the run safe to retry.
"""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from reelmart.functions.times import utc_day
from reelmart.operators.joins import (
    lookup_join,
    semi_join,
    hint_shuffle_join,
    union_by_name,
)
from reelmart.plans.details import latest_details
from reelmart.plans.extraction import extract
from reelmart.plans.mart import create_tables, load_mart, build_topic_videos
from reelmart.plans.retry import retry_quarantined
from reelmart.plans.selection import get_latest_run_start, search_new_videos
from reelmart.plans.staging import write_to_staging
from reelmart.session import materialize, meanwhile, run_concurrently
from reelmart.settings import DEFAULT_RUN_START, MIN_SUBSCRIBERS
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import RESPONSE_KINDS, SEARCH
from reelmart.sources.table import Table
from reelmart.sources.warehouse import Mart, Staged, Staging, collect_batch_ids


def run_daily(
    inputs: Inputs,
    staging: Staging,
    mart: Mart,
    started_at: datetime,
    min_subscribers: int = MIN_SUBSCRIBERS,
    batch_id: int | None = None,
) -> None:
    """Search for videos that are new since the last logged run, stage and load them, and log the run.

    Rows that earlier loads rejected for a missing parent are loaded if this run supplies it.
    ``started_at`` identifies the run; an already logged run is skipped. ``batch_id`` defaults to
    one more than the highest logged, staged or landed id.
    """
    if started_at.tzinfo is None:
        raise ValueError("started_at needs a time zone")
    if _find_batch_by_start_time(mart.run_log, started_at) is not None:
        return

    def search() -> DataFrame:
        hits = search_new_videos(
            inputs.search_candidates, inputs.topics, mart.run_log.read()
        )
        return materialize(hits.select("query_text", "video_id"))

    batch_id, details, hits = run_concurrently(
        inputs.spark,
        partial(_claim_batch_id, inputs, staging, mart, started_at, batch_id),
        partial(latest_details, inputs, staging),
        search,
    )
    candidates = details.for_pairs(hits)
    channels = candidates.channels.filter(col("subscriber_count") >= min_subscribers)
    videos = semi_join(candidates.videos, channels, ["channel_id"])
    filtered_dfs = (videos, channels, semi_join(hits, videos, ["video_id"]))
    batch = Staged(*(df.withColumn("batch_id", lit(batch_id)) for df in filtered_dfs))
    with meanwhile(inputs.spark, partial(details.quarantine, staging)):
        write_to_staging(staging, batch, [batch_id])

    run_date = started_at.astimezone(timezone.utc).date()
    has_prior_rejects = mart.rejects.exists()
    load_mart(mart, staging.read([batch_id]), run_date)
    if has_prior_rejects:
        retry_quarantined(mart, run_date)
    _log_run(mart.run_log, batch_id, lit(started_at))


def catch_up(
    inputs: Inputs, staging: Staging, mart: Mart, min_subscribers: int = MIN_SUBSCRIBERS
) -> list[int]:
    """Backfill the landed runs missing from the run log, oldest first, and return their ids.

    A missed run's start time and date come from its earliest search response. Searches that landed
    under a daily run's id are also loaded, because the daily run does not read them.
    """
    landed_runs = (
        inputs.responses(SEARCH)
        .groupBy("batch_id")
        .agg(F.min("fetched_at").alias("start"))
    )
    backfilled_runs = staging.started_runs.missing(mart.run_log.read(), ["batch_id"])
    missed_runs = landed_runs.join(backfilled_runs, "batch_id", "left_anti")
    runs = sorted(
        missed_runs.select("batch_id", unix_micros("start"), utc_day("start")).collect()
    )
    logged_ids = collect_batch_ids(mart.run_log.read())
    for batch_id, start_micros, run_date in runs:
        extract(inputs, staging, min_subscribers, [batch_id])
        load_mart(mart, staging.read([batch_id]), run_date)
        if batch_id not in logged_ids:
            _log_run(mart.run_log, batch_id, timestamp_micros(lit(start_micros)))
    return [run.batch_id for run in runs]


def incremental_batch_load(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    started_at: datetime = DEFAULT_RUN_START,
    topics_file: str | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Run one daily load into a mart initialized from the prior tables and run log.

    Returns the mart's topic-video pairs and the watermark for the next run.
    ``topics_file`` is a JSON file whose ``queries`` override the topics table.
    """
    inputs = Inputs(spark, data_dir, topics_file)
    mart = Mart(spark, mart_dir)
    create_tables(mart, inputs, [*mart.star, mart.run_log])
    run_daily(inputs, Staging(spark, mart.folder), mart, started_at, batch_id=batch_id)
    watermark = (
        get_latest_run_start(mart.run_log.read()).scalar().alias("next_watermark")
    )
    return build_topic_videos(mart).select(
        "query_text", "video_id", "video_title", "channel_id", "viewcount", watermark
    )


def catch_up_missed_runs(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    topics_file: str | None = None,
) -> DataFrame:
    """Backfill the landed runs that were never logged into an initially empty mart.

    Returns every video fact with its source ``batch_id`` and its video and channel details.
    ``topics_file`` is a JSON file whose ``queries`` override the topics table.
    """
    inputs = Inputs(spark, data_dir, topics_file)
    mart = Mart(spark, mart_dir)
    run_concurrently(
        spark,
        partial(create_tables, mart),
        partial(mart.run_log.create, inputs.run_log),
    )
    catch_up(inputs, Staging(spark, mart.folder), mart)

    subscriber_counts = mart.channel_facts.read().select(
        "channel_id", "subscriber_count"
    )
    channels = mart.channels.read().join(
        hint_shuffle_join(subscriber_counts), "channel_id", "left"
    )
    facts = mart.video_facts.read().join(
        hint_shuffle_join(mart.videos.read()), "video_id"
    )
    return lookup_join(facts, hint_shuffle_join(channels), ["channel_id"]).select(
        "video_id",
        "batch_id",
        "channel_id",
        "viewcount",
        "video_title",
        "channel_title",
        "subscriber_count",
    )


def _find_batch_by_start_time(runs: Table, started_at: datetime) -> int | None:
    run = (
        runs.read()
        .filter(col("start_date") == lit(started_at))
        .select("batch_id")
        .first()
    )
    return run.batch_id if run else None


def _claim_batch_id(
    inputs: Inputs,
    staging: Staging,
    mart: Mart,
    started_at: datetime,
    wanted: int | None,
) -> int:
    """Return the id an earlier attempt claimed, or else claim ``wanted`` or the next free id."""
    claimed_id = _find_batch_by_start_time(staging.started_runs, started_at)
    if claimed_id is not None:
        return claimed_id
    used_ids = collect_batch_ids(mart.run_log.read().union(staging.started_runs.read()))
    if wanted in used_ids:
        raise ValueError(f"another run has the id {wanted}")
    if wanted is None:
        wanted = _get_max_batch_id(inputs, staging, max(used_ids, default=0)) + 1
    _log_run(staging.started_runs, wanted, lit(started_at))
    return wanted


def _get_max_batch_id(inputs: Inputs, staging: Staging, lower_bound: int) -> int:
    """Return the highest staged or landed batch id. ``lower_bound`` lets scans skip older files."""
    source_dfs = [
        staging.pairs.read(),
        *(inputs.responses(kind) for kind in RESPONSE_KINDS if inputs.has(kind.table)),
    ]
    locations = (inputs, Inputs(inputs.spark, staging.folder))
    source_dfs += [
        location.staged_pairs
        for location in locations
        if location.has(staging.pairs.name)
    ]
    newer_batches = union_by_name(df.select("batch_id") for df in source_dfs).filter(
        col("batch_id") > lower_bound
    )
    return newer_batches.agg(F.max("batch_id")).first()[0] or lower_bound


def _log_run(runs: Table, batch_id: int, start_time: Column) -> None:
    single_row = runs.spark.range(1, numPartitions=1)
    runs.append(
        single_row.select(
            lit(batch_id).alias("batch_id"), start_time.alias("start_date")
        )
    )
