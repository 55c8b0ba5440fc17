"""Test response body parsing. The malformed bodies are synthetic test data."""

import json

import pytest

from reelmart.plans.ingest import ingest_video_responses, quarantine_rejects
from reelmart.plans.requests import plan_search_requests
from reelmart.sources.inputs import Inputs, read_topic_settings
from reelmart.sources.responses import (
    ITEM_ORDER,
    SEARCH,
    VIDEO,
    filter_valid_items,
    parse_body_items,
    checked_items,
    rejected,
)
from reelmart.sources.warehouse import Staging
from tests.tables import (
    assert_matches_reference_sql,
    hit,
    make_response,
    collect_sorted_rows,
    video_item,
    write_tables,
)


def test_body_must_be_a_single_strict_json_object(spark):
    valid_bodies = [
        "{}",
        ' {"items": null}\n',
        '{"items": []}',
        '{"Items": [1]}',
        '{"a": 1, "a": 2}',
    ]
    malformed_bodies = [
        *(
            None,
            "",
            "null",
            "5",
            '"text"',
            "[{}]",
            "{}{}",
            "{},{}",
            "{}}",
            "{} and more",
        ),
        *('{"items": [{}', '{"items": {}}', '{"items": ""}', '{"items": [],}'),
        *("{'items': []}", '{"a": NaN}', '{"a": 01}'),
        *('{"items": []}],"x":[1', "{}]}", "{},{}]}", '{"a": "', '{"a": [1'),
    ]
    bodies_df = spark.createDataFrame(
        list(enumerate(valid_bodies + malformed_bodies)), "n int, body string"
    )
    items = [
        parsed
        for _, parsed in collect_sorted_rows(bodies_df.select("n", parse_body_items()))
    ]
    assert items == [[]] * len(valid_bodies) + [None] * len(malformed_bodies)


def test_malformed_items_do_not_invalidate_other_items(spark, tmp_path):
    items = [
        5,
        hit("v1", "c1"),
        {"id": "flat", "snippet": [1]},
        None,
        [],
        hit("v2", "c2"),
    ]
    items.append(json.dumps(hit("v3", "c3")))
    input_dir = write_tables(
        tmp_path, search_responses=[make_response(1, items, topic="tea")]
    )
    checked_df = checked_items(Inputs(spark, input_dir).responses(SEARCH), SEARCH)

    assert collect_sorted_rows(
        filter_valid_items(checked_df).select("item_no", "video_id")
    ) == [(2, "v1"), (6, "v2")]
    assert collect_sorted_rows(
        rejected(checked_df, SEARCH).select("item_no", "bad_fields")
    ) == [(item_no, ["id.videoId", "snippet.channelId"]) for item_no in (1, 3, 4, 5, 7)]


def test_quarantine_stores_records_and_reasons_without_duplicates(spark, tmp_path):
    invalid_item = video_item("v1", "c1", likes=None, duration="P1M")
    response = make_response(1, [video_item("v0", "c1"), invalid_item], batch_id=7)
    truncated_response = {**make_response(2, [], batch_id=8), "body": '{"items": ['}
    input_dir = write_tables(
        tmp_path / "in", video_responses=[response, truncated_response, response]
    )
    for _ in range(2):
        quarantine_rejects(spark, input_dir, str(tmp_path / "staging"))

    rejects_df = Staging(spark, str(tmp_path / "staging")).rejects.read()
    rejected_item, rejected_body = collect_sorted_rows(
        rejects_df.select("batch_id", "item_no", "reasons", "record")
    )
    assert rejected_item[:2] == (7, 2)
    assert rejected_item[2] == [
        "contentDetails.duration: malformed",
        "statistics.likeCount: missing",
    ]
    assert json.loads(rejected_item[3]) == invalid_item
    assert rejected_body == (8, 0, ["body: unreadable"], '{"items": [')


def test_ingest_assigns_row_ids_in_fetch_order_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        staged_df = ingest_video_responses(spark, awkward_dir, str(tmp_path))
    assert_matches_reference_sql(staged_df, awkward_dir, "ingest_video_responses")

    fetch_times_df = (
        Inputs(spark, awkward_dir).responses(VIDEO).select("response_id", "fetched_at")
    )
    stored_df = (
        Staging(spark, str(tmp_path))
        .videos.read()
        .join(fetch_times_df.distinct(), "response_id")
    )
    row_ids = [
        row[-1] for row in collect_sorted_rows(stored_df.select(*ITEM_ORDER, "row_id"))
    ]
    assert row_ids == sorted(set(row_ids))


def test_reads_topics_from_settings_file(spark, empty_dir, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"queries": ["tea", "Tea", "tea", None]}, indent=4)
    )
    requests_df = plan_search_requests(spark, empty_dir, str(settings_path))
    assert [request[:2] for request in collect_sorted_rows(requests_df)] == [
        ("Tea", None),
        ("tea", None),
    ]


def test_malformed_settings_file_raises(spark, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"queries": ["tea"')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_topic_settings(spark, str(settings_path)).collect()
