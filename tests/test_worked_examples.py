"""Tests for report, history and data quality jobs on small inputs with hand-computed results.

The input rows cover the ties, nulls and boundary values in each job's rules.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from reelmart.catalog import JOBS
from tests.tables import (
    channel_item,
    hit,
    make_response,
    collect_sorted_rows,
    utc,
    video_item,
    write_tables,
)

EXAMPLES = {}
MONDAY = utc("2024-01-01")
_TIMESTAMP_COLUMNS = ("start_date", "published_at", "indexed_at")
_COLUMN_DEFAULTS = {
    "batch_id": 1,
    "channel_id": "c",
    "kind": "video",
    "event_type": "completed",
}


def register_example(name, expected, **tables):
    EXAMPLES[name] = tables, expected


def table(columns, *rows):
    """Build rows numbered from 1, defaulting to distinct videos in the same batch and channel."""
    records = []
    for row_id, values in enumerate(rows, 1):
        overrides = dict(
            zip(columns.split(), values if isinstance(values, tuple) else [values])
        )
        timestamps = {
            name: utc(overrides[name])
            for name in _TIMESTAMP_COLUMNS
            if isinstance(overrides.get(name), str)
        }
        records.append(
            _COLUMN_DEFAULTS
            | {"row_id": row_id, "video_id": f"v{row_id}"}
            | overrides
            | timestamps
        )
    return records


def pairs(*specs):
    """Build staged topic-video pairs from "topic video [batch_id]" strings (default batch: 1)."""
    rows = [(*spec.split(), 1)[:3] for spec in specs]
    return table(
        "query_text video_id batch_id",
        *((topic, video_id, int(batch_id)) for topic, video_id, batch_id in rows),
    )


def make_run_log(**start_dates):
    return table(
        "batch_id start_date",
        *((int(name[1:]), start_date) for name, start_date in start_dates.items()),
    )


register_example(
    "check_unique_keys",
    [("day", None, "2024-01-01", None, 2), ("staged_pair", 1, "v", "a", 3)],
    prior_dates=table("date_id full_date", (1, MONDAY.date()), (2, MONDAY.date())),
    staged_videos=table("video_id batch_id", ("v", 1), ("v", 2), ("V", 1)),
    staged_queries=pairs("a v", "a v", "a v", "A v", "a v 2"),
)
register_example(
    "check_foreign_keys",
    [
        ("fact_channel", None, "c", 2),
        ("fact_date", 0, None, 2),
        ("pair_video", None, "V1", 1),
    ],
    prior_channel_stats=table("date_id", 0, 0),
    staged_channels=table("batch_id", 9),
    staged_videos=table("batch_id", 5),
    staged_queries=pairs("a v1", "a V1"),
)
register_example(
    "check_column_rules",
    [
        ("staged_channels", 2, "channel_title", "max_length", 256),
        ("staged_channels", 3, "published_at", "not_null", None),
    ],
    staged_channels=table(
        "channel_title published_at",
        ("🫖" * 255, MONDAY),
        (" " * 256, MONDAY),
        (None, None),
    ),
)
register_example(
    "preview_channel_upsert",
    [
        ("a", "same", False, False),
        ("b", "update", True, False),
        ("c", "untouched", None, None),
        ("d", "insert", None, None),
    ],
    prior_channels=table("channel_id", "a", "b", "c"),
    staged_channels=table(
        "channel_id channel_title batch_id",
        *[
            ("a", None, 2),
            ("a", "late", 1),
            ("b", "", 1),
            ("c", "x" * 256, 1),
            ("d", None, 1),
        ],
    ),
)
register_example(
    "extraction_funnel",
    [(1, "a", 1, 6, 5, 4, 3, 2, 1)],
    search_responses=2
    * [
        make_response(
            1, [{}, *map(hit, "vvwvv", ["other run", "small", *3 * ["big"]])], topic="a"
        )
    ],
    video_responses=[make_response(1, [video_item("v", "big")])],
    channel_responses=[
        make_response(1, [channel_item("small", "999"), channel_item("big", "1000")]),
        make_response(2, [channel_item("other run")], batch_id=2),
    ],
)
register_example(
    "watermark_missed_videos",
    [
        (
            "a",
            "v1",
            datetime(2023, 12, 31, 23, 59, 59, 900000),
            *2 * [datetime(2024, 1, 2)],
            1,
        )
    ],
    topics=table("query_text", "a"),
    run_log=make_run_log(r1="2024-01-01 00:00:00.7", r2="2024-01-02"),
    search_candidates=table(
        "query_text published_at indexed_at",
        ("a", "2023-12-31 23:59:59.9", "2024-01-02"),
        ("a", "2024-01-01", "2024-01-02"),
        ("a", "2020-01-01", "2024-01-01"),
        ("a", "2020-01-01", "2024-01-02 00:00:01"),
    ),
)
register_example(
    "selection_settings_sweep",
    [
        (
            page_size,
            min_subscribers,
            *4 * [int(page_size > 5 and min_subscribers <= 1000)],
        )
        for page_size in (5, 10, 25, 50)
        for min_subscribers in (0, 100, 1000, 10_000, 100_000)
    ],
    topics=table("query_text", "a"),
    search_candidates=table(
        "query_text channel_id relevance",
        ("a", "c", float("nan")),
        *5 * [("a", "unknown", -1.0)],
    ),
    channel_responses=[make_response(1, [channel_item("c", "1000")])],
)
register_example(
    "batch_load_audit",
    [
        ("staged_queries", 1, 1, 1, 0, 0, 1, False),
        ("staged_queries", 2, 3, 1, 1, 1, 2, True),
    ],
    staged_queries=pairs("a v 2", "a v 2", "A v 2", "a v 1"),
    run_log=make_run_log(r2=MONDAY),
)
register_example(
    "daily_run_health",
    [
        (date(2024, 1, 1), 2, 4, None, "ok"),
        (date(2024, 1, 2), 0, 0, 4, "missed"),
        (date(2024, 1, 3), 1, 2, 4, "ok"),
        (date(2024, 1, 4), 1, 1, 3, "low"),
    ],
    run_log=make_run_log(
        r1=MONDAY, r2="2024-01-01 23:59:59", r4="2024-01-03", r5="2024-01-04"
    ),
    staged_queries=pairs(
        "a v 1", "a w 1", "a w 2", "a x 2", "a y 2", "a z 3", "a v 4", "b v 4", "a v 5"
    ),
)
register_example(
    "profile_staged_videos",
    [
        (1, "channel_id", 3, 0, 1, 1, 1),
        *[
            (1, name, 3, 3, 0, None, None)
            for name in ("commentcount", "default_audio_language", "likecount")
        ],
        (1, "video_description", 3, 3, 0, None, None),
        (1, "video_duration", 3, 3, 0, None, None),
        (1, "video_id", 3, 0, 3, 2, 2),
        (1, "video_title", 3, 1, 2, 0, 1),
        (1, "viewcount", 3, 0, 2, -1, 7),
    ],
    staged_videos=table("video_title viewcount", ("", 7), ("🫖", 7), (None, -1)),
)
register_example(
    "channel_title_history",
    [
        ("c", 1, None, None, 1, 5),
        ("c", 2, "", None, 5, 6),
        ("c", 3, None, None, 6, None),
    ],
    staged_channels=table(
        "batch_id channel_title",
        (6, None),
        (1, "overwritten"),
        (1, None),
        (3, None),
        (5, ""),
    ),
)
register_example(
    "video_edit_log",
    [(1, "tags", "v", 2, 3), (3, "video_title", "v", 1, 2)],
    staged_videos=table(
        "video_id batch_id video_title tags",
        *[
            ("v", 2, "", [None, "a"]),
            ("v", 1, None, ["a", None]),
            ("v", 1, "", ["a", None]),
        ],
    ),
)
register_example(
    "video_view_growth",
    [("v", 3, 1, 4, -6, -12), ("v", 4, 3, 5, 1, None)],
    run_log=make_run_log(r1=MONDAY, r3="2024-01-01 12:00", r4="2024-01-01 12:00"),
    staged_videos=table(
        "video_id batch_id viewcount",
        *[
            ("v", 1, 9),
            ("v", 1, 10),
            ("v", 1, None),
            ("v", 2, 99),
            ("v", 3, 4),
            ("v", 4, 5),
        ],
    ),
)
register_example(
    "channel_daily_subscribers",
    [
        ("c", date(2024, 1, 1), 2, 0),
        ("c", date(2024, 1, 2), 2, 1),
        ("c", date(2024, 1, 3), 3, 0),
    ],
    run_log=make_run_log(
        r1="2024-01-01 23:59:59", r2=MONDAY, r3="2024-01-03", r4="2024-01-04"
    ),
    staged_channels=table(
        "batch_id subscriber_count", (2, 2), (1, 1), (3, 3), (4, None), (5, 5)
    ),
)
register_example(
    "subscribers_at_publication",
    [
        ("v1", "c", datetime(2024, 1, 1), 2, datetime(2024, 1, 1)),
        ("v2", "c", datetime(2023, 12, 31, 23, 59, 59, 999999), None, None),
        ("v3", "c", None, None, None),
    ],
    run_log=make_run_log(r1=MONDAY, r2=MONDAY, r3=MONDAY),
    staged_channels=table(
        "batch_id subscriber_count", (2, 2), (1, 1), (3, None), (4, 4)
    ),
    staged_videos=table("published_at", MONDAY, "2023-12-31 23:59:59.999999", None),
)
register_example(
    "topic_result_churn",
    [("a", 1, None, 2, 0, 0, 0), ("a", 3, 1, 0, 1, 1, 0), ("a", 7, 3, 2, 1, 0, 1)],
    staged_queries=pairs("a v 1", "a w 1", "a w 3", "a w 3", "a v 7", "a x 7"),
)
register_example(
    "hit_streaks",
    [("a", "v", 3, 2, 2, 1), ("a", "w", 1, 1, 1, 0)],
    run_log=make_run_log(r1=MONDAY, r4=MONDAY, r5=MONDAY, r7=MONDAY),
    staged_queries=pairs("a v 1", "a v 4", "a v 4", "a v 6", "a v 7", "a w 5", "a x 8"),
)
register_example(
    "channel_cohort_retention",
    [(date(2024, 1, 1), 0, 2, 2, 1), (date(2024, 1, 1), 2, 1, 2, 0.5)],
    run_log=make_run_log(r1=MONDAY, r2="2024-01-07 23:59:59", r4="2024-01-15"),
    staged_channels=table(
        "channel_id batch_id", ("a", 1), ("a", 2), ("b", 2), ("b", 3), ("a", 4)
    ),
)
register_example(
    "monthly_publication_report",
    [(2023, 12, 2, 1, 5, 0, 0)],
    staged_videos=table(
        "video_id batch_id published_at viewcount",
        *[
            ("a", 2, MONDAY, 9),
            ("a", 1, "2023-12-31 23:59:59", 5),
            ("b", 1, "2023-12-01", None),
        ],
        *[("c", 1, None, 1), ("c", 2, MONDAY, 1)],
    ),
)
register_example(
    "topic_performance",
    [("a", 4, 1, 1, 13, 8, 6.5), ("b", 1, 0, 1, 10, 5, 10), ("c", 1, 1, 0, 0, 0, None)],
    staged_queries=pairs("a v1", "a v1 2", "a v2", "a v3", "a none", "b v1", "c none"),
    staged_videos=table("viewcount", 10, 3, None),
)
register_example(
    "top_videos_per_topic",
    [
        ("a", rank, f"v{n}", None, "c", None, 1 + (n == 9))
        for rank, n in enumerate([9, 1, 10, 11, 2, 3, 4, 5, 6, 7], 1)
    ],
    staged_queries=pairs(*(f"a v{n}" for n in range(13))),
    staged_videos=table("viewcount", *8 * [1], 2, 1, 1, None),
)
register_example(
    "channel_leaderboard",
    [("a", 2, 4, 1, 0.8, None), ("b", 1, 4, 1, 0.8, None), ("c", 1, 2, 3, 1, 7)],
    staged_videos=table(
        "channel_id viewcount", ("a", 4), ("a", None), ("b", 4), ("c", 2)
    ),
    staged_channels=table("batch_id subscriber_count", (2, 7), (1, 6)),
)
register_example(
    "topic_channel_concentration",
    [("a", 5, 3, "B", 0.4, 0.36)],
    staged_queries=pairs("a v1", "a v1", "a v1 2", "a v2", "a v2 2", "a v3", "a none"),
    staged_videos=table("channel_id", "a", "B", "A"),
)
register_example(
    "language_calendar_rollup",
    [
        (is_total, language, *period, videos, 1, views)
        for is_total, language, videos, views in [
            (0, None, 1, 0),
            (0, "", 1, 3),
            (1, None, 2, 3),
        ]
        for period in [(None, None), (2024, None), (2024, 1)]
    ],
    staged_videos=table(
        "default_audio_language published_at viewcount",
        *[(None, MONDAY, None), ("", MONDAY, 3), ("en", None, 1)],
    ),
)
register_example(
    "duration_band_engagement",
    [("a", 1, 2, 0, 0.1, 0.25, None)],
    staged_queries=pairs("a v1", "a v2", "a v3", "a v4", "b v5"),
    staged_videos=table(
        "video_duration viewcount likecount commentcount",
        *[
            (239, 10, 1, None),
            (240, 10, 1, 2),
            (1200, 10, 2, 0),
            (1201, 0, 1, 1),
            (9, 9, None, 1),
        ],
    ),
)
register_example(
    "publishing_slot_performance",
    [
        (day, hour, *((2, 1, 1.5) if (day, hour) == (7, 23) else (0, 0, None)))
        for day in range(1, 8)
        for hour in range(24)
    ],
    staged_videos=table(
        "published_at viewcount",
        ("2024-01-07 23:59", 1),
        ("2023-12-31 23:00", 2),
        (MONDAY, None),
    ),
)
register_example(
    "channel_upload_cadence",
    [("c", 3, 302_400, 604_800, 2)],
    staged_videos=table(
        "published_at channel_id",
        *[
            ("2024-01-01 00:00:00.9", "c"),
            ("2024-01-01 00:00:00.1", "c"),
            ("2024-01-08", "c"),
        ],
        *[(MONDAY, "single"), (None, "single")],
    ),
)
register_example(
    "breakout_videos",
    [("v6", "c", 25, 2.5, 10)],
    staged_videos=table(
        "viewcount channel_id",
        *[(views, "c") for views in (1, 1, 2, 3, 24, 25)],
        *[(views, "four") for views in (1, 1, 1, 99, None)],
        *[(views, "unseen") for views in (0, 0, 0, 9, 9)],
    ),
)
register_example(
    "tag_monthly_trends",
    [
        ("b", date(2024, 1, 1), 1, 1, 0, 0.5),
        ("чай", date(2023, 12, 1), 1, 0, 0, 1),
        ("чай", date(2024, 1, 1), 1, 2, 1, 0.5),
        ("чай", date(2024, 3, 1), 1, 3, 0, 1),
    ],
    staged_videos=table(
        "published_at tags viewcount",
        *[
            ("2023-12-31", [" ЧАЙ", "чай"], None),
            (MONDAY, ["чай"], 2),
            (MONDAY, ["b"], 1),
        ],
        *[(MONDAY, [" ", None], 9), ("2024-03-01", ["чай"], 3)],
    ),
)
register_example(
    "tag_cooccurrence",
    [("a", "b", 5, 6, 5, 7 / 6)],
    staged_videos=table(
        "tags", *4 * [["b", "a", "c"]], ["B ", "A", "a"], ["a"], ["c"], [""]
    ),
)
register_example(
    "suggest_topics_from_tags",
    [("t", 1, "b", 2, 2, 2), ("t", 2, "c", 2, 2, 2), ("t", 3, "a", 2, 3, 4 / 3)],
    topics=table("query_text", " Listed", None),
    staged_queries=pairs("t v1", "t v2", "u v1", "u v1 2"),
    staged_videos=table("tags", *2 * [["d", "c", "B", "a", "listed"]], ["a", "d"]),
)
register_example(
    "approx_topic_reach",
    [(None, 3, 1, 1), ("a", 2, 1, 1), ("b", 1, 0, 0)],
    search_candidates=table(
        "query_text video_id channel_id kind",
        *[
            *2 * [("a", "v", "c", "video")],
            ("b", None, None, "video"),
            ("c", "w", "d", "Video"),
        ],
    ),
)
register_example(
    "approx_view_quantiles",
    [(None, 1, 7, 7, 7), ("en", 15, 2, 3, 3)],
    staged_videos=table(
        "default_audio_language viewcount",
        *[(None, 7), ("de", None), *5 * [("en", 1), ("en", 2), ("en", 3)]],
    ),
)
register_example(
    "approx_frequent_tags",
    [("a", 1995), ("b", 4)],
    staged_videos=table("tags", *1995 * [["A", " a"]], *4 * [["b", ""]], ["c", None]),
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected examples, run concurrently as one job leaves most cores idle."""

    def run_job(name, input_dir):
        return collect_sorted_rows(
            JOBS[name](spark, write_tables(input_dir, **EXAMPLES[name][0]))
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(results, name):
    def approx_row(row):
        return tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )

    assert list(map(approx_row, results[name].result())) == EXAMPLES[name][1]
