"""Reprocess quarantined rows into the mart once their late-arriving parent has been loaded.

A load processes only its own run, so it never revisits rows rejected by earlier loads. Reading
those rows from quarantine avoids a full reload of staging.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from reelmart import schemas
from reelmart.operators.constraints import NO_PARENT, filter_valid_rows
from reelmart.operators.joins import (
    anti_join,
    lookup_join,
    hint_shuffle_join,
    union_by_name,
)
from reelmart.operators.keys import max_stored_value
from reelmart.plans.admission import (
    REJECT_KEY,
    LoadCandidates,
    as_rejects,
    read_quarantined_orphans,
    build_channel_fact_candidates,
    build_pair_candidates,
    build_video_fact_candidates,
    quarantine_rejects,
)
from reelmart.plans.dimensions import load_dates, load_topics
from reelmart.plans.facts import load_bridge, load_channel_facts, load_video_facts
from reelmart.plans.mart import create_tables, load_mart
from reelmart.session import materialize, run_concurrently
from reelmart.settings import DEFAULT_LOAD_DATE
from reelmart.sources.older_mart import OlderMart
from reelmart.sources.table import Table
from reelmart.sources.warehouse import Mart, Staged, Staging, collect_batch_ids


def retry_quarantined(mart: Mart, load_date: date) -> None:
    """Load the quarantined pairs and facts whose parents now exist and that pass validation.

    Missing topics and dates are added. The loaded rows are removed from quarantine last, so an
    interrupted retry can be rerun. All other rows remain in quarantine.
    """
    retryable = _get_retryable_rows(mart)
    retryable_keys = union_by_name(df.select(*REJECT_KEY) for df in retryable)
    if retryable_keys.isEmpty():
        return
    run_concurrently(
        mart.spark,
        partial(load_topics, mart, retryable.pairs),
        partial(load_dates, mart, channels=retryable.channels, videos=retryable.videos),
    )
    run_concurrently(
        mart.spark,
        partial(load_bridge, mart, retryable.pairs),
        partial(load_video_facts, mart, retryable.videos, load_date),
        partial(load_channel_facts, mart, retryable.channels, load_date),
    )
    mart.rejects.rewrite(
        lambda df: anti_join(df, hint_shuffle_join(retryable_keys), REJECT_KEY)
    )


def migrate_legacy_quarantine(mart: Mart, legacy_inputs: OlderMart) -> None:
    """Seed the mart's quarantine with a legacy mart's rejected rows, which have no ``batch_id``."""
    if mart.rejects.exists() or not legacy_inputs.has("quarantined_rows"):
        return
    legacy_rows = legacy_inputs.quarantined_rows.withColumn(
        "batch_id", lit(None).cast("bigint")
    )
    is_pair = isnotnull("query_text")
    reasons = lit([f"older mart: {NO_PARENT}"])
    candidate_sets = build_pair_candidates(
        mart, legacy_rows.filter(is_pair)
    ), build_video_fact_candidates(mart, legacy_rows.filter(~is_pair))
    rejects_by_table = {
        candidates.target: candidates.rows.withColumn("reasons", reasons)
        for candidates in candidate_sets
    }
    quarantine_rejects(
        mart,
        union_by_name(map(as_rejects, rejects_by_table, rejects_by_table.values())),
    )


def retry_quarantined_rows(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load staging into a legacy mart one run at a time, then retry rows with late-arriving parents.

    The legacy mart's quarantined rows are also retried and are treated as the earliest. Returns
    each pair and video fact inserted by this call, with its source run and whether it was inserted
    by the retry.
    """
    legacy_inputs = OlderMart(spark, data_dir)
    mart = Mart(spark, mart_dir)
    create_tables(mart, legacy_inputs)
    migrate_legacy_quarantine(mart, legacy_inputs)
    target_tables = {"pair": mart.bridge, "fact": mart.video_facts}

    def get_max_load_numbers() -> dict[str, Column]:
        return {
            entity: max_stored_value(table.read_numbered(), "load_no")
            for entity, table in target_tables.items()
        }

    initial_load_numbers = get_max_load_numbers()
    for batch_id in collect_batch_ids(
        union_by_name(df.select("batch_id") for df in legacy_inputs.staged)
    ):
        staged_run = legacy_inputs.staged.of_batches([batch_id])
        load_mart(
            mart, _materialize_run(staged_run, Staging(spark, data_dir)), load_date
        )
    pre_retry_load_numbers = get_max_load_numbers()
    retry_quarantined(mart, load_date)

    pairs, facts = (
        table.read_numbered()
        .filter(col("load_no") > initial_load_numbers[entity])
        .withColumns(
            {
                "entity": lit(entity),
                "retried": col("load_no") > pre_retry_load_numbers[entity],
            }
        )
        for entity, table in target_tables.items()
    )
    return union_by_name(
        [lookup_join(pairs, hint_shuffle_join(mart.topics.read()), ["query_id"]), facts]
    ).select(
        "entity",
        "video_id",
        "query_text",
        "batch_id",
        "channel_id",
        "viewcount",
        "retried",
    )


def _materialize_run(staged_run: Staged, staging: Staging) -> Staged:
    """Materialize one run's rows so that each load step avoids scanning all runs.

    Tables that this library wrote to ``staging`` are skipped, as they are already partitioned by run.
    """

    def materialize_if_needed(df: DataFrame, table: Table) -> DataFrame:
        return df if table.exists() else materialize(df)

    tasks = (
        partial(materialize_if_needed, *source)
        for source in zip(staged_run, staging.staged_tables)
    )
    return Staged(*run_concurrently(staging.spark, *tasks))


def _get_retryable_rows(mart: Mart) -> Staged:
    """Return the quarantined rows that now pass validation, each with its quarantine key."""

    def revalidate(quarantined_df: DataFrame, candidates: LoadCandidates) -> DataFrame:
        return materialize(
            filter_valid_rows(quarantined_df, candidates.rules, candidates.parents)
        )

    videos = read_quarantined_orphans(mart, mart.video_facts, schemas.STAGED_VIDEOS)
    channels = read_quarantined_orphans(
        mart, mart.channel_facts, schemas.STAGED_CHANNELS
    )
    pairs = read_quarantined_orphans(mart, mart.bridge, schemas.STAGED_PAIRS)
    tasks = (
        partial(revalidate, videos, build_video_fact_candidates(mart, videos)),
        partial(revalidate, channels, build_channel_fact_candidates(mart, channels)),
        partial(revalidate, pairs, build_pair_candidates(mart, pairs)),
    )
    return Staged(*run_concurrently(mart.spark, *tasks))
