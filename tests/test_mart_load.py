"""Tests for extraction and mart loads: two hand-computed runs, reruns, failures and repairs."""

import json
from datetime import date

import pytest

from reelmart.history.videos import load_fact_video_run
from reelmart.plain_sql import statement
from reelmart.plans import single_tables
from reelmart.plans.extraction import extract, extract_to_staging
from reelmart.plans.maintenance import (
    compact_staged_videos,
    deduplicate_dates,
    purge_retired_topics,
)
from reelmart.plans.mart import (
    create_tables,
    load_mart,
    refresh_mart,
    build_topic_videos,
    build_video_overview,
)
from reelmart.plans.retry import retry_quarantined
from reelmart.plans.single_tables import load_dim_language, load_dim_query
from reelmart.quality.integrity import count_mart_violations
from reelmart.reports.calendar import monthly_publication_report
from reelmart.sources.inputs import Inputs
from reelmart.sources.table import Table
from reelmart.sources.warehouse import Mart, Staging
from reelmart.steps.loading import lookup_language_key, lookup_query_key, persist_mart
from tests.awkward_data import generate_edge_case_tables
from tests.tables import (
    assert_matches_reference_sql,
    channel_item,
    collect_layer_rows,
    failing_write,
    hit,
    write_landing_file,
    make_response,
    collect_sorted_rows,
    run_sql,
    utc,
    video_item,
    write_tables,
)

FIRST_DAY = date(2024, 3, 1)
SECOND_DAY = date(2024, 3, 2)


def write_two_runs(folder):
    english = {"defaultAudioLanguage": "en"}
    german = {"defaultAudioLanguage": "de"}
    return write_tables(
        folder,
        topics=[{"query_text": topic} for topic in ("qa", "qb", "qc")],
        search_responses=[
            make_response(
                1, [hit("v1", "c1"), hit("v2", "c3"), hit("v3", "c2")], topic="qa"
            ),
            make_response(2, [hit("v1", "c1"), hit("v4", "c1")], topic="qb"),
            make_response(3, [*[hit("v3", "c2")] * 5, hit("v1", "c1")], topic="qc"),
            make_response(
                4, [hit(video, "c1") for video in ("v1", "v5", "v6")], 2, topic="qa"
            ),
        ],
        video_responses=[
            make_response(1, [video_item("v1", "c1", "100", title="One", **english)]),
            make_response(
                2,
                [
                    video_item(
                        "v2", "c3", "3000000000", publishedAt="2024-02-12T23:59:59Z"
                    )
                ],
            ),
            make_response(
                3, [video_item("v3", "c2"), video_item("v4", "c1", likes=None)]
            ),
            make_response(
                4, [video_item("v1", "c1", "500", title="One, edited", **english)], 2
            ),
            make_response(
                5,
                [video_item("v5", "c1", publishedAt="2024-03-01T15:00:00Z", **german)],
                2,
            ),
            make_response(
                6, [video_item("v6", "c1", publishedAt="2024-02-10T12:00:00Z")], 2
            ),
        ],
        channel_responses=[
            make_response(
                1,
                [channel_item("c1", "1000", title="Alpha"), channel_item("c2", "999")],
            ),
            make_response(
                2, [channel_item("c3", "5000", publishedAt="2024-02-10T01:00:00Z")]
            ),
            make_response(3, [channel_item("c1", "2000", title="Alpha 2")], 2),
        ],
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return the inputs, staging layer and mart after loading both runs."""
    inputs = Inputs(spark, write_two_runs(tmp_path_factory.mktemp("runs")))
    mart = Mart(spark)
    staging = Staging(spark, mart.folder)
    for batch_id, load_date in ((1, FIRST_DAY), (2, SECOND_DAY)):
        extract(inputs, staging, batches=[batch_id])
        load_mart(mart, staging.read([batch_id]), load_date)
    return inputs, staging, mart


def test_dimensions_after_two_runs(loaded):
    _, _, mart = loaded
    assert collect_sorted_rows(mart.channels.read()) == [
        ("c1", "Alpha 2", ""),
        ("c3", "c3", ""),
    ]
    assert collect_sorted_rows(
        mart.dates.read().selectExpr("date_id", "string(full_date)")
    ) == [
        (1, "2020-01-05"),
        (2, "2024-02-10"),
        (3, "2024-02-12"),
        (4, "2024-03-01"),
    ]
    assert collect_sorted_rows(mart.topics.read().select("query_text")) == [
        ("qa",),
        ("qb",),
    ]
    assert mart.languages.read().count() == 3
    videos_df = mart.videos.read().join(mart.languages.read(), "lang_id")
    assert collect_sorted_rows(
        videos_df.select("video_title", "default_audio_language")
    ) == [
        ("One", "en"),
        ("v2", None),
        ("v5", "de"),
        ("v6", None),
    ]


def test_bridge_and_facts_after_two_runs(loaded):
    _, _, mart = loaded
    assert collect_sorted_rows(
        build_topic_videos(mart).select("query_text", "video_id")
    ) == [
        *[("qa", video) for video in ("v1", "v2", "v5", "v6")],
        ("qb", "v1"),
    ]
    assert collect_sorted_rows(mart.video_facts.read()) == [
        ("v1", "c1", 3, 100, 1, 0, FIRST_DAY, 1),
        ("v2", "c3", 3, 3_000_000_000, 1, 0, FIRST_DAY, 1),
        ("v5", "c1", 4, 10, 1, 0, SECOND_DAY, 2),
        ("v6", "c1", 2, 10, 1, 0, SECOND_DAY, 2),
    ]
    assert collect_sorted_rows(mart.channel_facts.read()) == [
        ("c1", 1, 1000, 1, FIRST_DAY),
        ("c3", 2, 5000, 1, FIRST_DAY),
    ]
    assert count_mart_violations(mart).filter("violations > 0").isEmpty()


def test_video_missing_like_count_and_its_bridge_row_are_quarantined(loaded):
    _, staging, mart = loaded
    rejected_responses_df = staging.rejects.read()
    assert collect_sorted_rows(rejected_responses_df.select("reasons")) == [
        (["statistics.likeCount: missing"],)
    ]
    ((target, batch_id, reasons, record, copies),) = collect_sorted_rows(
        mart.rejects.read()
    )
    assert (target, batch_id, reasons, copies) == (
        "dim_video_query",
        1,
        ["video_id: no_parent"],
        1,
    )
    assert json.loads(record) == {"batch_id": 1, "query_text": "qb", "video_id": "v4"}


def test_extract_and_load_are_idempotent(loaded):
    inputs, staging, mart = loaded
    before = collect_layer_rows(staging), collect_layer_rows(mart)
    extract(inputs, staging)
    load_mart(mart, staging.read(), date(2030, 1, 1))
    assert (collect_layer_rows(staging), collect_layer_rows(mart)) == before
    assert len({row[0] for row in before[0]["staged_videos"]}) == 5


def test_reports_read_job_output_tables(spark, loaded):
    report_df = monthly_publication_report(spark, loaded[2].folder)
    assert collect_sorted_rows(report_df) == [
        (2024, 2, 3, 2, 3_000_000_110, 3, 0),
        (2024, 3, 1, 1, 10, 1, 0),
    ]


def test_initial_load_needs_no_prior_tables_but_rejects_missing_folder(
    spark, loaded, tmp_path
):
    warehouse_dir = str(tmp_path / "house")
    with pytest.raises(FileNotFoundError, match="house"):
        refresh_mart(spark, warehouse_dir)
    extract_to_staging(spark, loaded[0].folder, warehouse_dir)
    assert collect_sorted_rows(
        refresh_mart(spark, warehouse_dir, warehouse_dir)
    ) == collect_sorted_rows(build_video_overview(loaded[2]))


def test_incremental_load_of_exported_mart_preserves_keys(spark, loaded, tmp_path):
    _, staging, expected_mart = loaded
    source_mart = Mart(spark)
    target_mart = Mart(spark)
    load_mart(source_mart, staging.read([1]), FIRST_DAY)
    export_names = "channels dates languages queries videos video_queries video_stats channel_stats"
    for table, name in zip(source_mart.star, export_names.split()):
        table.read().write.parquet(f"{tmp_path}/prior_{name}.parquet")
    create_tables(target_mart, Inputs(spark, str(tmp_path)))
    load_mart(target_mart, staging.read([2]), SECOND_DAY)
    for actual, expected in zip(target_mart.star, expected_mart.star):
        assert collect_sorted_rows(actual.read()) == collect_sorted_rows(
            expected.read()
        )


def test_subscriber_threshold_is_configurable(spark, loaded):
    staged_df = extract_to_staging(spark, loaded[0].folder, min_subscribers=5000)
    assert collect_sorted_rows(
        staged_df.select("batch_id", "query_text", "video_id")
    ) == [(1, "qa", "v2")]


def test_retry_loads_quarantined_rows_with_late_arriving_dimensions(spark, tmp_path):
    base_row = {
        "video_id": "v",
        "channel_id": "c",
        "published_at": utc("2024-02-12 23:59:59.999999"),
        "likecount": 1,
        "video_duration": 60,
    }
    folder = write_tables(
        tmp_path,
        staged_queries=[
            {"query_text": "tea", "video_id": video, "batch_id": 1}
            for video in ("v", "never")
        ],
        staged_videos=[
            {**base_row, "row_id": 1, "batch_id": 1, "viewcount": None},
            {**base_row, "row_id": 2, "batch_id": 1, "viewcount": 7},
            {
                **base_row,
                "row_id": 3,
                "batch_id": 2,
                "viewcount": 8,
                "video_title": "Tea",
            },
        ],
        staged_channels=[
            {
                **base_row,
                "row_id": 1,
                "batch_id": 2,
                "channel_title": "c" * 256,
                "video_count": 4,
            },
            {"row_id": 2, "batch_id": 3, "channel_id": "c"},
        ],
    )
    staged = Inputs(spark, folder).staged
    mart = Mart(spark)
    for batch_id in (1, 2, 3):
        load_mart(mart, staged.of_batches([batch_id]), FIRST_DAY)
    assert all(table.read().isEmpty() for table in mart.star[-3:])

    for _ in range(2):
        retry_quarantined(mart, SECOND_DAY)
        assert collect_sorted_rows(
            build_topic_videos(mart).select("query_text", "video_id")
        ) == [("tea", "v")]
        assert collect_sorted_rows(mart.video_facts.read()) == [
            ("v", "c", 1, 7, 1, None, SECOND_DAY, 1)
        ]
        assert collect_sorted_rows(mart.channel_facts.read()) == [
            ("c", 1, None, 4, SECOND_DAY)
        ]
        quarantined_df = mart.rejects.read().filter(
            "target_table IN ('dim_video_query', 'fact_video_stat')"
        )
        assert collect_sorted_rows(
            quarantined_df.selectExpr("json_tuple(record, 'video_id', 'row_id')")
        ) == [
            ("never", None),
            ("v", "1"),
        ]


@pytest.mark.parametrize(
    "job",
    [
        single_tables.load_dim_channel,
        single_tables.load_dim_date,
        single_tables.load_dim_language,
        single_tables.load_dim_query,
        single_tables.load_dim_video,
        single_tables.load_video_query_bridge,
        single_tables.load_fact_video_stat,
        single_tables.load_fact_channel_stat,
        single_tables.replace_channel_stats,
        load_fact_video_run,
    ],
)
def test_single_table_load_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_rows, rerun_rows = (
        collect_sorted_rows(job(spark, awkward_dir, str(tmp_path))) for _ in range(2)
    )
    assert first_rows and rerun_rows == first_rows


@pytest.fixture(scope="module")
def unbroken(spark, awkward_dir):
    mart = Mart(spark)
    refresh_mart(spark, awkward_dir, mart.folder)
    return mart


@pytest.mark.parametrize("table", ["dim_video", "fact_video_stat", "rejected_rows"])
def test_rerun_completes_load_after_write_failure(spark, awkward_dir, unbroken, table):
    mart = Mart(spark)
    with failing_write(table):
        refresh_mart(spark, awkward_dir, mart.folder)
    assert collect_layer_rows(mart)[table] == []
    refresh_mart(spark, awkward_dir, mart.folder)
    assert collect_layer_rows(mart) == collect_layer_rows(unbroken)


def test_large_table_key_filtering_produces_same_mart(
    spark, awkward_dir, unbroken, monkeypatch
):
    monkeypatch.setattr("reelmart.sources.table._LARGE_TABLE_BYTES", 0)
    mart = Mart(spark)
    for _ in range(2):
        refresh_mart(spark, awkward_dir, mart.folder)
        assert collect_layer_rows(mart) == collect_layer_rows(unbroken)
    assert mart.videos.keys_for(mart.videos.read().limit(1), ["video_id"]).count() == 1


def test_all_rows_rejected_by_dimension_are_quarantined(awkward_dir, unbroken):
    rejects_df = (
        unbroken.rejects.read().filter("target_table = 'dim_video'").select("record")
    )
    rejected_ids = sorted(
        (json.loads(record)["row_id"],) for (record,) in collect_sorted_rows(rejects_df)
    )
    valid_sql = statement("fitting_videos")
    invalid_sql = (
        f"SELECT row_id FROM staged_videos EXCEPT SELECT row_id FROM ({valid_sql})"
    )
    assert rejected_ids == collect_sorted_rows(run_sql(awkward_dir, invalid_sql))


def test_reported_row_counts_match_persisted_tables(spark, awkward_dir, unbroken):
    counts = dict(collect_sorted_rows(persist_mart(spark, awkward_dir)))
    assert counts == {"run_log": 6} | {
        table.name: table.read().count() for table in unbroken.star
    }


def test_date_deduplication_fixes_violations_and_is_idempotent(spark, awkward_dir):
    mart = Mart(spark)
    overview = collect_sorted_rows(refresh_mart(spark, awkward_dir, mart.folder))
    assert not count_mart_violations(mart).filter("violations > 0").isEmpty()
    deduplicate_dates(mart)
    assert count_mart_violations(mart).filter("violations > 0").isEmpty()
    assert collect_sorted_rows(build_video_overview(mart)) == overview

    repaired = collect_layer_rows(mart)
    deduplicate_dates(mart)
    assert collect_layer_rows(mart) == repaired


@pytest.mark.parametrize(
    "job, members",
    [(load_dim_language, "language_members"), (load_dim_query, "topic_members")],
)
def test_surrogate_keys_are_unique_and_increase_across_loads(
    spark, awkward_dir, job, members
):
    dimension_df = job(spark, awkward_dir)
    assert_matches_reference_sql(
        dimension_df.drop(dimension_df.columns[0]), awkward_dir, members
    )
    keys, _, loads = zip(*collect_sorted_rows(dimension_df))
    assert len(set(keys)) == len(keys) and keys[0] >= 1
    assert list(loads) == sorted(loads)


def test_lookups_map_each_member_to_unique_surrogate_key(spark, awkward_dir):
    videos_df = lookup_language_key(spark, awkward_dir)
    language_keys = collect_sorted_rows(
        videos_df.select("default_audio_language", "lang_id").distinct()
    )
    assert [language for language, key in language_keys if key is None] == ["x" * 11]
    pairs_df = lookup_query_key(spark, awkward_dir)
    assert_matches_reference_sql(pairs_df.drop("query_id"), awkward_dir, "pairs")
    for member_keys in (
        language_keys,
        collect_sorted_rows(pairs_df.select("query_text", "query_id").distinct()),
    ):
        assert len(member_keys) == len(set(dict(member_keys).values()))


def test_staging_can_be_purged_and_compacted_in_place(spark, awkward_dir, tmp_path):
    folder = write_tables(tmp_path, **generate_edge_case_tables(seed=1))
    deleted_counts_df = (
        purge_retired_topics(spark, folder, folder)
        .groupBy("entity")
        .sum("rows_deleted")
    )
    before = Inputs(spark, awkward_dir).staged
    purged = Inputs(spark, folder)
    count_diffs = [
        before_df.count() - after_df.count()
        for before_df, after_df in zip(before, purged.staged)
    ]
    assert dict(collect_sorted_rows(deleted_counts_df)) == dict(
        zip(("video", "channel", "topic"), count_diffs)
    )
    assert purge_retired_topics(spark, folder).isEmpty()

    compact_staged_videos(spark, folder, folder)
    compacted = Inputs(spark, folder)
    columns = ["row_id", *purged.staged_videos.columns[3:]]
    assert compacted.staged_videos.count() < purged.staged_videos.count()
    for select_videos in (Inputs.first_videos, Inputs.latest_videos):
        assert collect_sorted_rows(
            select_videos(compacted, *columns)
        ) == collect_sorted_rows(select_videos(purged, *columns))


def test_extraction_preserves_existing_staged_batches(spark, awkward_dir, tmp_path):
    folder = write_tables(tmp_path, **generate_edge_case_tables(seed=1))
    extract_to_staging(spark, folder, folder)
    isolated_staging = Staging(spark)
    extract(Inputs(spark, awkward_dir), isolated_staging)
    for existing_df, new_df, merged_df in zip(
        Inputs(spark, awkward_dir).staged,
        isolated_staging.read(),
        Inputs(spark, folder).staged,
    ):
        existing_df, new_df, merged_df = (
            df.drop("row_id") for df in (existing_df, new_df, merged_df)
        )
        assert collect_sorted_rows(merged_df) == collect_sorted_rows(
            existing_df.union(new_df.subtract(existing_df))
        )
    videos_df = Inputs(spark, folder).staged_videos
    assert videos_df.count() == videos_df.select("row_id").distinct().count()


def test_fact_video_run_includes_late_arriving_rows_and_run_log_entries(
    spark, tmp_path
):
    def stage_videos(*rows):
        columns = ("row_id", "batch_id", "video_id", "viewcount")
        write_landing_file(
            tmp_path / "in", "staged_videos", [dict(zip(columns, row)) for row in rows]
        )

    def log_run(batch_id):
        write_landing_file(
            tmp_path / "in",
            "run_log",
            [{"batch_id": batch_id, "start_date": utc("2024-03-01")}],
        )

    def load_facts():
        facts_df = load_fact_video_run(
            spark, write_tables(tmp_path / "in"), str(tmp_path / "mart")
        )
        return collect_sorted_rows(facts_df.select("video_id", "batch_id", "viewcount"))

    stage_videos((1, 2, "a", 20), (2, 1, "a", 10))
    log_run(1)
    assert load_facts() == [("a", 1, 10)]
    stage_videos((3, 1, "b", 5), (4, 1, "a", 11))
    log_run(2)
    assert load_facts() == [("a", 1, 11), ("a", 2, 20), ("b", 1, 5)]


def test_load_looks_up_parent_keys_once(spark, loaded, monkeypatch):
    scanned_tables = []
    original_keys_for = Table.keys_for

    def spy_keys_for(table, *args):
        scanned_tables.append(table.name)
        return original_keys_for(table, *args)

    monkeypatch.setattr(Table, "keys_for", spy_keys_for)
    load_mart(Mart(spark), loaded[1].read([1]), FIRST_DAY)
    # The video dimension needs a second lookup to identify its own new rows.
    assert (scanned_tables.count("dim_channel"), scanned_tables.count("dim_video")) == (
        1,
        2,
    )
