"""Test that streaming results are independent of micro-batch boundaries, late data and replays."""

import json
import os

import pytest

from reelmart.catalog import JOBS
from reelmart.cli import main
from reelmart.plain_sql import statement
from reelmart.plans.mart import load_mart
from reelmart.sources.arrivals import NUM_MICRO_BATCHES
from reelmart.sources.responses import RESPONSE_KINDS, SEARCH
from reelmart.sources.warehouse import Staging
from reelmart.streaming.mart import incremental_stream_load
from tests.awkward_data import generate_edge_case_tables
from tests.tables import (
    assert_matches_reference_sql,
    channel_item,
    failing_write,
    hit,
    write_landing_file,
    make_response,
    collect_sorted_rows,
    run_sql,
    video_item,
    write_parquet_file,
    write_tables,
)

# Maps each job to the last table it writes in a micro-batch.
LAST_WRITTEN_TABLE_BY_JOB = {
    "incremental_stream_load": "fact_video_stat",
    "stream_channel_upsert": "dim_channel_current",
    "stream_match_hits_to_details": "hit_matches",
    "stream_new_video_alerts": "new_video_alerts",
    "stream_response_health": "response_health",
    "stream_subscriber_crossings": "subscriber_crossings",
    "stream_video_stats": "video_stats",
}


def assert_expected_result(result_df, input_dir, name):
    if name != "stream_new_video_alerts":
        assert_matches_reference_sql(result_df, input_dir, name)
        return
    alerts = collect_sorted_rows(result_df)
    candidates = collect_sorted_rows(run_sql(input_dir, statement("new_topic_videos")))
    assert alerts and set(alerts) <= set(candidates)
    assert [alert[:2] for alert in alerts] == sorted({row[:2] for row in candidates})


@pytest.mark.parametrize("name", LAST_WRITTEN_TABLE_BY_JOB)
def test_stream_resumes_after_stop_and_failed_micro_batch(spark, tmp_path, name):
    tables = generate_edge_case_tables(seed=2)
    job = JOBS[name]
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    # The mart keeps a video's first loaded version, so its stream must not see later updates here.
    streamed_tables = [
        kind.table
        for kind in ([SEARCH] if job is incremental_stream_load else RESPONSE_KINDS)
    ]
    for table in streamed_tables:
        write_landing_file(landing_dir, table, tables[table][::2])
    input_dir = write_tables(landing_dir, **tables)
    assert_expected_result(job(spark, input_dir, output_dir), input_dir, name)

    for table in streamed_tables:
        write_landing_file(landing_dir, table, tables[table][1::2])
    with failing_write(LAST_WRITTEN_TABLE_BY_JOB[name]):
        job(spark, input_dir, output_dir)
    assert_expected_result(job(spark, input_dir, output_dir), input_dir, name)

    files_before = set(tmp_path.rglob("*.parquet"))
    assert_expected_result(job(spark, input_dir, output_dir), input_dir, name)
    assert set(tmp_path.rglob("*.parquet")) - files_before == set()


@pytest.mark.parametrize("name", LAST_WRITTEN_TABLE_BY_JOB)
def test_replaying_written_but_uncommitted_micro_batch_is_idempotent(
    spark, awkward_dir, tmp_path, name
):
    with failing_write(LAST_WRITTEN_TABLE_BY_JOB[name], after=1, once_stored=True):
        JOBS[name](spark, awkward_dir, str(tmp_path))
    assert_expected_result(
        JOBS[name](spark, awkward_dir, str(tmp_path)), awkward_dir, name
    )
    assert len(list(tmp_path.glob("progress/*/commits/[0-9]*"))) == NUM_MICRO_BATCHES


def test_micro_batch_reads_details_that_arrive_while_stream_is_running(
    spark, tmp_path, monkeypatch
):
    def write_details(index):
        video_id, channel_id = f"v{index}", f"c{index}"
        write_landing_file(
            tmp_path,
            "video_responses",
            [make_response(index, [video_item(video_id, channel_id)])],
        )
        write_landing_file(
            tmp_path,
            "channel_responses",
            [make_response(index, [channel_item(channel_id)])],
        )

    def write_details_then_load_mart(*args):
        write_details(1)
        load_mart(*args)

    for index in range(2):
        search_response = make_response(
            index, [hit(f"v{index}", f"c{index}")], topic="tea"
        )
        write_landing_file(tmp_path, "search_responses", [search_response])
    os.utime(tmp_path / "search_responses.parquet" / "0.parquet", (1e9, 1e9))
    write_details(0)
    monkeypatch.setattr(
        "reelmart.streaming.mart.load_mart", write_details_then_load_mart
    )
    videos_df = incremental_stream_load(
        spark, write_tables(tmp_path, topics=[{"query_text": "tea"}])
    )
    assert collect_sorted_rows(videos_df.select("video_id", "viewcount")) == [
        ("v0", 10),
        ("v1", 10),
    ]


@pytest.mark.parametrize("as_one_file", [False, True])
def test_pending_hit_is_loaded_when_details_arrive_late(spark, tmp_path, as_one_file):
    landing_dir = tmp_path / "landing"
    mart_dir = str(tmp_path / "mart")
    responses = {"video_responses": [], "channel_responses": []}

    def add_response(table, item):
        responses[table].append(make_response(len(responses[table]), [item]))
        if as_one_file:
            write_parquet_file(
                landing_dir / f"{table}.parquet", table, responses[table]
            )
        else:
            write_landing_file(landing_dir, table, responses[table][-1:])

    def load_and_verify():
        result_df = incremental_stream_load(spark, input_dir, mart_dir)
        assert_matches_reference_sql(result_df, input_dir, "incremental_stream_load")
        return collect_sorted_rows(result_df.select("video_id", "viewcount"))

    search_response = make_response(
        1, [hit("v0", "c0"), hit("v1", "c1"), hit("v2", "c0")], topic="tea"
    )
    add_response("video_responses", video_item("v0", "c0"))
    add_response("video_responses", video_item("v1", "c1"))
    add_response("channel_responses", channel_item("c0"))
    input_dir = write_tables(
        landing_dir, topics=[{"query_text": "tea"}], search_responses=[search_response]
    )
    assert load_and_verify() == [("v0", 10)]
    add_response("channel_responses", channel_item("c1"))
    add_response("video_responses", video_item("v2", "c2"))
    assert load_and_verify() == [("v0", 10), ("v1", 10), ("v2", None)]
    add_response("channel_responses", channel_item("c2", "5"))
    assert load_and_verify() == [("v0", 10), ("v1", 10), ("v2", 10)]
    assert Staging(spark, mart_dir).pending_hits.read().isEmpty()


def test_very_late_item_becomes_first_video_observation(spark, tmp_path):
    for response_id, fetched_at in enumerate(["2024-03-01", "2020-01-01"]):
        write_landing_file(
            tmp_path,
            "video_responses",
            [
                make_response(
                    response_id, [video_item("v", "c", fetched_at[:4])], at=fetched_at
                )
            ],
        )
        stats_df = JOBS["stream_video_stats"](
            spark, str(tmp_path), str(tmp_path / "stats")
        )
    assert collect_sorted_rows(
        stats_df.select("first_viewcount", "viewcount", "sightings")
    ) == [(2020, 2024, 2)]


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    responses = generate_edge_case_tables(seed=2)["channel_responses"]
    name = "stream_channel_upsert"
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    write_landing_file(landing_dir, "channel_responses", responses[::2])
    input_dir = write_tables(landing_dir)
    JOBS[name](spark, input_dir, output_dir)
    write_landing_file(landing_dir, "channel_responses", responses[1::2])
    os.utime(landing_dir / "channel_responses.parquet" / "1.parquet", (1e9, 1e9))
    assert_expected_result(JOBS[name](spark, input_dir, output_dir), input_dir, name)


@pytest.mark.parametrize("name", ["ingest_video_responses", "stream_video_stats"])
@pytest.mark.parametrize(
    "file", ["video_responses.jsonl", "video_responses.jsonl/first.jsonl"]
)
def test_reads_responses_from_json_lines(spark, awkward_dir, tmp_path, name, file):
    responses = generate_edge_case_tables(seed=1)["video_responses"]
    lines = (
        json.dumps(row, default=lambda timestamp: timestamp.isoformat())
        for row in responses
    )
    (tmp_path / file).parent.mkdir(exist_ok=True)
    (tmp_path / file).write_text("\n".join(lines))
    assert_expected_result(JOBS[name](spark, str(tmp_path)), awkward_dir, name)


def test_stream_resumes_after_compaction(spark, tmp_path, capsys):
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    name = "stream_match_hits_to_details"
    for index in range(3):
        write_landing_file(
            landing_dir,
            "search_responses",
            [make_response(index, [hit("v", "c")], topic="tea")],
        )
        write_landing_file(
            landing_dir,
            "video_responses",
            [make_response(index, [video_item("v", "c")])],
        )
        assert (
            JOBS[name](spark, str(landing_dir), output_dir).count() == (index + 1) ** 2
        )
        main(["compact", "--folder", output_dir])
    assert (
        f"{output_dir}/matchable_items/version=1"
        in capsys.readouterr().out.splitlines()
    )
