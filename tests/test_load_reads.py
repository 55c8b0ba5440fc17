"""Test table scan counts in loads and repairs, and that scan optimizations preserve results."""

import re

import pytest

from reelmart.plans.admission import build_dimension_candidates, quarantine
from reelmart.plans.dimensions import build_new_date_rows
from reelmart.plans.mart import load_mart, resume_stopped_load
from reelmart.plans.retry import retry_quarantined_rows
from reelmart.plans.rollback import roll_back_batch
from reelmart.schemas import LANGUAGE_COLUMN
from reelmart.session import materialize
from reelmart.settings import DEFAULT_LOAD_DATE
from reelmart.sources.inputs import Inputs
from reelmart.sources.warehouse import Mart, Staging
from tests.plans import plans_of_writes, count_table_scans
from tests.tables import collect_layer_rows, collect_sorted_rows, utc, write_tables

pytestmark = pytest.mark.usefixtures("full_paths_in_plans")

STAGING_TABLES = ("staged_videos", "staged_channels", "staged_queries")


@pytest.fixture(scope="module")
def odd_runs(tmp_path_factory):
    # Two synthetic batches with null IDs, duplicates and rows that fail validation.
    base_row = {
        "row_id": 1,
        "batch_id": 1,
        "channel_id": "c",
        "published_at": utc("2024-01-01"),
    }
    video = {**base_row, "video_id": "v", "video_title": "b", "video_duration": 1}
    video |= {"viewcount": 5, "likecount": 1}
    channel = {**base_row, "channel_title": "b", "subscriber_count": 5}
    pair = {"query_text": "tea", "video_id": "v", "batch_id": 1}
    return write_tables(
        tmp_path_factory.mktemp("odd_runs"),
        staged_videos=[
            {**video, "row_id": 0, "video_title": None, "likecount": None},
            video,
            {**video, "video_title": "a", "viewcount": 6},
            {**video, "row_id": 2, "video_id": None},
            *[{**video, "row_id": 3, "channel_id": None, LANGUAGE_COLUMN: "x" * 11}]
            * 2,
            {**video, "row_id": 4, "batch_id": 2, "video_id": None},
            {**video, "row_id": 5, "batch_id": 2, "video_id": "late"},
            {**video, "row_id": 6, "batch_id": 2, LANGUAGE_COLUMN: "eo"},
            {**video, "row_id": 7, "batch_id": 2, "published_at": utc("2024-02-02")},
        ],
        staged_channels=[
            {**channel, "row_id": 0, "channel_title": "c" * 256, "published_at": None},
            channel,
            {**channel, "channel_title": "a", "subscriber_count": 6},
            {**channel, "row_id": 2, "channel_id": None},
            {
                **channel,
                "row_id": 3,
                "batch_id": 2,
                "channel_title": None,
                "subscriber_count": 9,
            },
        ],
        staged_queries=[
            pair,
            {**pair, "batch_id": 2},
            {**pair, "query_text": None},
            {**pair, "video_id": None},
            *[{**pair, "video_id": "late"}] * 2,
        ],
    )


@pytest.fixture
def large_tables(monkeypatch):
    monkeypatch.setattr("reelmart.sources.table._LARGE_TABLE_BYTES", 0)


def count_staging_scans(plans):
    return [count_table_scans(plans)[name] for name in STAGING_TABLES]


def test_incremental_load_scans_input_staging_once_per_batch(spark, odd_runs):
    with plans_of_writes() as plans:
        inserted_df = retry_quarantined_rows(spark, odd_runs)
    assert collect_sorted_rows(
        inserted_df.select("entity", "video_id", "batch_id", "viewcount", "retried")
    ) == [
        ("fact", "late", 2, 5, False),
        ("fact", "v", 1, 5, False),
        ("pair", "late", 1, None, True),
        ("pair", "v", 1, None, False),
    ]
    assert count_staging_scans(plans) == [2, 2, 2]


def test_load_scans_dim_video_and_quarantine_once(spark, odd_runs, large_tables):
    staged = Inputs(spark, odd_runs).staged
    mart = Mart(spark)
    load_mart(mart, staged.of_batches([1]), DEFAULT_LOAD_DATE)
    with plans_of_writes() as plans:
        load_mart(mart, staged.of_batches([2]), DEFAULT_LOAD_DATE)
    # A null ID never matches an existing key, so each batch inserts its own null-ID row.
    assert collect_sorted_rows(mart.videos.read().select("video_id")) == [
        (None,),
        (None,),
        ("late",),
        ("v",),
    ]
    assert (
        count_table_scans(plans)["dim_video"],
        count_table_scans(plans)["rejected_rows"],
    ) == (1, 1)


def test_small_quarantine_is_scanned_once_for_all_candidates(spark, odd_runs):
    mart = Mart(spark)
    candidates = build_dimension_candidates(mart, Inputs(spark, odd_runs).staged)
    quarantine(mart, *candidates)
    rejected_rows = collect_sorted_rows(mart.rejects.read())
    with plans_of_writes() as plans:
        quarantine(mart, *candidates)
    assert rejected_rows and collect_sorted_rows(mart.rejects.read()) == rejected_rows
    assert count_table_scans(plans)["rejected_rows"] == 1


def test_new_date_rows_scan_only_fact_keys_above_dimension_max(spark, odd_runs):
    dates_df = materialize(
        spark.sql("SELECT 3L AS date_id, DATE '2024-01-01' AS full_date")
    )
    facts_df = materialize(spark.sql("SELECT explode(array(2L, 7L, NULL)) AS date_id"))
    sources = {"videos": Inputs(spark, odd_runs).staged_videos}
    assert collect_sorted_rows(
        build_new_date_rows(sources, dates_df.limit(0), facts_df).select("date_id")
    ) == [(8,), (9,)]
    with plans_of_writes() as plans:
        assert collect_sorted_rows(
            materialize(build_new_date_rows(sources, dates_df, facts_df)).select(
                "date_id"
            )
        ) == [(8,)]
    assert re.search(r"DataFilters: \[[^\]]*date_id#\w+ > ", plans[0])


@pytest.mark.parametrize(
    "folder, refresh", [("odd_runs", False), ("odd_runs", True), ("awkward_dir", False)]
)
def test_deduplicating_staged_rows_produces_same_mart(spark, request, folder, refresh):
    staged = Inputs(spark, request.getfixturevalue(folder)).staged
    baseline_mart = Mart(spark)
    deduplicated_mart = Mart(spark)
    load_mart(baseline_mart, staged, DEFAULT_LOAD_DATE, refresh)
    load_mart(deduplicated_mart, staged, DEFAULT_LOAD_DATE, refresh, many_runs=True)
    assert collect_layer_rows(deduplicated_mart) == collect_layer_rows(baseline_mart)


def test_rollback_computes_rows_to_reload_once(spark, odd_runs, large_tables):
    staging, mart = Staging(spark), Mart(spark)
    for table, df in zip(staging.staged_tables, Inputs(spark, odd_runs).staged):
        table.create(df)
    load_mart(mart, staging.read(), DEFAULT_LOAD_DATE)
    with plans_of_writes() as plans:
        roll_back_batch(staging, mart, 1, DEFAULT_LOAD_DATE)
    assert collect_sorted_rows(mart.bridge.read().select("video_id", "batch_id")) == [
        ("v", 2)
    ]
    titles_df = mart.videos.read().select("video_id", "video_title")
    assert collect_sorted_rows(titles_df) == [(None, "b"), ("late", "b"), ("v", "b")]
    # Each table is scanned for the batch's IDs, their rows, its dimension members and the rewrite.
    # Videos are also scanned for removed channels and languages, and channels for date origins.
    assert count_staging_scans(plans) == [6, 5, 4]


def test_resumed_load_builds_keys_and_facts_from_earliest_records(
    spark, odd_runs, large_tables
):
    resumed_mart = Mart(spark)
    baseline_mart = Mart(spark)
    with plans_of_writes() as plans:
        channels_df = resume_stopped_load(spark, odd_runs, resumed_mart.folder)
    assert collect_sorted_rows(channels_df) == [(None, "b", 0), ("c", None, 1)]
    load_mart(baseline_mart, Inputs(spark, odd_runs).staged, DEFAULT_LOAD_DATE)
    for name in (
        "dim_video_query",
        "fact_video_stat",
        "fact_channel_stat",
        "rejected_rows",
    ):
        assert collect_sorted_rows(
            resumed_mart.table(name).read()
        ) == collect_sorted_rows(baseline_mart.table(name).read())
    assert count_staging_scans(plans) == [8, 6, 3]
