import json
from datetime import datetime

import pytest

from reelmart.catalog import JOBS
from reelmart.plans.daily import (
    catch_up,
    catch_up_missed_runs,
    incremental_batch_load,
    run_daily,
)
from reelmart.plans.selection import read_watermark
from reelmart.session import materialize
from reelmart.sources.inputs import Inputs
from reelmart.sources.warehouse import Mart, Staging
from tests.plans import get_broadcast_join_keys, plans_of_writes
from tests.tables import (
    assert_matches_reference_sql,
    channel_item,
    collect_layer_rows,
    failing_write,
    hit,
    write_landing_file,
    make_response,
    collect_sorted_rows,
    utc,
    video_item,
    write_parquet_file,
    write_tables,
)


def candidate(video_id, published_at):
    return {
        "query_text": "tea",
        "video_id": video_id,
        "published_at": utc(published_at),
        "indexed_at": utc(published_at),
        "kind": "video",
        "event_type": "completed",
    }


def test_run_uses_previous_start_time_as_search_watermark(spark, tmp_path):
    write_landing_file(tmp_path, "search_candidates", [candidate("old", "2001-01-01")])
    folder = write_tables(
        tmp_path,
        topics=[{"query_text": "tea"}],
        video_responses=[
            make_response(1, [video_item(v, "c") for v in ("old", "late", "new")], 40)
        ],
        channel_responses=[make_response(1, [channel_item("c")], 40)],
    )
    staging, mart = Staging(spark), Mart(spark)
    run_daily(Inputs(spark, folder), staging, mart, utc("2024-03-01 12:00:00.9"))
    candidates = [
        candidate("late", "2024-03-01 11:59:59.9"),
        candidate("new", "2024-03-01 12:00:00"),
    ]
    write_landing_file(tmp_path, "search_candidates", candidates)
    run_daily(Inputs(spark, folder), staging, mart, utc("2024-03-02 12:00:00"))

    assert collect_sorted_rows(staging.pairs.read()) == [
        ("tea", "new", 42),
        ("tea", "old", 41),
    ]
    assert collect_sorted_rows(
        mart.video_facts.read().selectExpr("video_id", "string(created_at)")
    ) == [
        ("new", "2024-03-02"),
        ("old", "2024-03-01"),
    ]


def test_run_parses_only_details_landed_since_previous_run(spark, tmp_path):
    videos = [
        video_item("a", "c", "1"),
        video_item("b", "c", "2"),
        video_item("bad", "c", "x"),
    ]
    write_landing_file(tmp_path, "video_responses", [make_response(1, videos)])
    write_landing_file(
        tmp_path, "channel_responses", [make_response(1, [channel_item("c", "999")])]
    )
    candidates = [candidate(video_id, "2024-03-02") for video_id in "ab"]
    folder = write_tables(
        tmp_path, topics=[{"query_text": "tea"}], search_candidates=candidates
    )
    staging, mart = Staging(spark), Mart(spark)
    run_daily(Inputs(spark, folder), staging, mart, utc("2024-03-01 12:00:00"))
    assert mart.videos.read().isEmpty()

    late_response = make_response(
        2, [video_item("a", "c", "3")], at="2024-03-01 11:00:00"
    )
    newer_response = make_response(
        3, [video_item("b", "c", "4")], at="2024-03-02 11:00:00"
    )
    write_landing_file(tmp_path, "video_responses", [late_response, newer_response])
    write_landing_file(
        tmp_path, "channel_responses", [make_response(2, [channel_item("c", "1000")])]
    )
    write_parquet_file(
        tmp_path / "video_responses.parquet" / "0.parquet", "video_responses", []
    )
    run_daily(Inputs(spark, folder), staging, mart, utc("2024-03-02 12:00:00"))
    assert collect_sorted_rows(
        mart.video_facts.read().select("video_id", "viewcount")
    ) == [("a", 1), ("b", 4)]
    assert collect_sorted_rows(
        staging.rejects.read().select("response_id", "item_no")
    ) == [(1, 3)]


def test_failed_run_preserves_watermark_and_retry_is_idempotent(spark, awkward_dir):
    mart = Mart(spark)
    staging = Staging(spark, mart.folder)
    with failing_write("fact_video_stat"):
        incremental_batch_load(spark, awkward_dir, mart.folder)
    assert read_watermark(mart.run_log.read()) == utc("2024-03-09 12:00:00")
    staging_snapshot = collect_layer_rows(staging)

    retry_df = incremental_batch_load(spark, awkward_dir, mart.folder)
    assert_matches_reference_sql(retry_df, awkward_dir, "incremental_batch_load")
    mart_snapshot = collect_layer_rows(mart)
    incremental_batch_load(spark, awkward_dir, mart.folder)
    assert (collect_layer_rows(staging), collect_layer_rows(mart)) == (
        staging_snapshot,
        mart_snapshot,
    )


def test_rejects_start_time_without_time_zone(spark, empty_dir):
    with pytest.raises(ValueError, match="time zone"):
        run_daily(
            Inputs(spark, empty_dir), Staging(spark), Mart(spark), datetime(2024, 1, 1)
        )


def land_run(folder, batch_id, video_id, title="c", with_details=True):
    search_response = make_response(
        batch_id, [hit(video_id, "c")], batch_id, topic="tea"
    )
    write_landing_file(folder, "search_responses", [search_response])
    if with_details:
        land_details(folder, batch_id, video_id, title)
    return write_tables(folder, topics=[{"query_text": "tea"}])


def land_details(folder, batch_id, video_id, title="c"):
    write_landing_file(
        folder,
        "video_responses",
        [make_response(batch_id, [video_item(video_id, "c")], batch_id)],
    )
    channel = channel_item("c", title=title)
    write_landing_file(
        folder, "channel_responses", [make_response(batch_id, [channel], batch_id)]
    )


def test_daily_run_does_not_cause_catch_up_to_skip_landed_batches(spark, tmp_path):
    land_details(tmp_path, 1, "v1")
    folder = land_run(tmp_path, 2, "v2", with_details=False)
    staging, mart = Staging(spark), Mart(spark)
    run_daily(Inputs(spark, folder), staging, mart, utc("2024-03-02"))
    land_details(tmp_path, 2, "v2")
    land_run(tmp_path, 3, "v3")
    assert catch_up(Inputs(spark, folder), staging, mart) == [2, 3]
    assert collect_sorted_rows(mart.videos.read().select("video_id")) == [
        ("v2",),
        ("v3",),
    ]
    assert collect_sorted_rows(mart.run_log.read().selectExpr("batch_id")) == [
        (2,),
        (3,),
    ]
    with pytest.raises(ValueError, match="another run"):
        run_daily(Inputs(spark, folder), staging, mart, utc("2024-03-03"), batch_id=2)


def test_catch_up_of_older_batch_does_not_overwrite_newer_title(spark, tmp_path):
    staging, mart = Staging(spark), Mart(spark)
    for batch_id, title in ((2, "new"), (1, "old")):
        catch_up(Inputs(spark, land_run(tmp_path, batch_id, "v", title)), staging, mart)
        mart.channels.rewrite(lambda df: df)
    assert collect_sorted_rows(mart.channels.read()) == [("c", "new", "")]


def test_daily_run_loads_pending_pairs_for_late_arriving_video(spark, tmp_path):
    write_landing_file(tmp_path, "video_responses", [])
    folder = write_tables(
        tmp_path,
        topics=[{"query_text": "tea"}, {"query_text": "green"}],
        search_responses=[make_response(1, [hit("v", "c")], topic="green")],
        channel_responses=[make_response(1, [channel_item("c")])],
        search_candidates=[candidate("v", "2024-03-02")],
    )
    staging, mart = Staging(spark), Mart(spark)
    catch_up(Inputs(spark, folder), staging, mart)
    write_landing_file(
        tmp_path, "video_responses", [make_response(1, [video_item("v", "c")])]
    )
    run_daily(Inputs(spark, folder), staging, mart, utc("2024-03-03"))
    assert collect_sorted_rows(mart.bridge.read().select("video_id", "batch_id")) == [
        ("v", 1),
        ("v", 2),
    ]
    assert mart.rejects.read().isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "extract_to_staging",
        "incremental_batch_load",
        "catch_up_missed_runs",
        "incremental_stream_load",
    ],
)
def test_reads_topics_from_settings_file(spark, tmp_path, name):
    write_parquet_file(tmp_path / "topics.parquet", "topics", [])
    write_landing_file(tmp_path, "search_candidates", [candidate("v", "2024-03-02")])
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"queries": ["tea"]}))
    result_df = JOBS[name](
        spark, land_run(tmp_path, 1, "v"), topics_file=str(settings_path)
    )
    assert collect_sorted_rows(result_df.select("video_id")) == [("v",)]


def test_catch_up_does_not_broadcast_videos_channels_or_topics(spark, tmp_path):
    land_run(tmp_path, 1, "a")
    folder = write_tables(tmp_path, topics=[{"query_text": "tea"}])
    with plans_of_writes() as plans:
        facts_df = materialize(catch_up_missed_runs(spark, folder))
    assert collect_sorted_rows(facts_df.select("video_id", "batch_id")) == [("a", 1)]
    assert not get_broadcast_join_keys(plans) & {
        "video_id",
        "channel_id",
        "query_text",
        "record",
    }
