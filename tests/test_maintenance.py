"""Tests for quarantine retries, batch rollback, channel erasure and mart exports."""

import json

from reelmart.cli import main
from reelmart.plans.erasure import erase_channels
from reelmart.plans.export import export_reporting_table
from reelmart.plans.mart import refresh_mart, with_published_date
from reelmart.plans.retry import retry_quarantined, retry_quarantined_rows
from reelmart.plans.rollback import roll_back_run
from reelmart.quality.loads import pairs_ahead_of_details
from reelmart.settings import DEFAULT_LOAD_DATE
from reelmart.sources.warehouse import Mart, Staging
from tests.awkward_data import generate_edge_case_tables
from tests.tables import (
    assert_matches_reference_sql,
    collect_layer_rows,
    failing_write,
    collect_sorted_rows,
    utc,
    write_tables,
)

STAGING_TABLES = ("staged_videos", "staged_channels", "staged_queries")
BAD_BATCH_ID = 4


def resolve_surrogate_keys(mart):
    """Return star schema and quarantine rows with surrogate keys replaced by dimension values."""
    dfs = [
        *(
            table.read()
            for table in (mart.channels, mart.dates, mart.languages, mart.topics)
        ),
        mart.videos.read().join(mart.languages.read(), "lang_id", "left"),
        mart.bridge.read().join(mart.topics.read(), "query_id", "left"),
        *(with_published_date(table.read(), mart) for table in mart.star[-2:]),
        mart.rejects.read(),
    ]
    return [
        collect_sorted_rows(df.drop("date_id", "lang_id", "query_id")) for df in dfs
    ]


def test_resumed_rollback_matches_mart_loaded_without_batch(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    video = {"video_title": "t", "video_duration": 1, "viewcount": 1, "likecount": 1}
    video |= {"channel_id": "fleeting", "published_at": utc("2001-01-01")}
    bad_batch_video = {
        "video_id": "once",
        "default_audio_language": "eo",
        "published_at": utc("2002-02-02"),
    }
    tables["staged_videos"] += [
        {**video, **bad_batch_video, "row_id": 900, "batch_id": BAD_BATCH_ID},
        {**video, "video_id": "orphaned", "row_id": 901, "batch_id": 5},
    ]
    tables["staged_channels"] += [
        {**video, "row_id": 900, "batch_id": BAD_BATCH_ID},
        {
            "channel_id": "dormant",
            "channel_title": "bad",
            "row_id": 901,
            "batch_id": BAD_BATCH_ID,
        },
    ]
    tables["staged_queries"] += [
        {"query_text": "fad", "video_id": "orphaned", "batch_id": BAD_BATCH_ID},
        {"query_text": "tea", "video_id": "once", "batch_id": 1},
    ]
    remaining = {
        name: [row for row in tables[name] if row["batch_id"] != BAD_BATCH_ID]
        for name in STAGING_TABLES
    }
    expected_mart, mart = Mart(spark), Mart(spark)
    refresh_mart(
        spark,
        write_tables(tmp_path / "rest", **(tables | remaining)),
        expected_mart.folder,
    )

    folder = write_tables(tmp_path / "all", **tables)
    with failing_write("fact_video_stat", after=1):
        roll_back_run(spark, folder, mart.folder)
    dimension_dfs = [
        table.read().drop("origin")
        for table in (mart.dates, mart.languages, mart.topics)
    ]
    assert_matches_reference_sql(
        roll_back_run(spark, folder, mart.folder), folder, "roll_back_run"
    )
    assert resolve_surrogate_keys(mart) == resolve_surrogate_keys(expected_mart)
    for table, before_df in zip(
        (mart.dates, mart.languages, mart.topics), dimension_dfs
    ):
        assert set(collect_sorted_rows(table.read().drop("origin"))) < set(
            collect_sorted_rows(before_df)
        )
    staged = Staging(spark, mart.folder).read()
    assert [df.count() for df in staged] == [
        len(remaining[name]) for name in STAGING_TABLES
    ]

    files = [table.read().inputFiles() for table in mart.tables]
    main(
        [
            "roll-back",
            str(BAD_BATCH_ID),
            "--staging",
            mart.folder,
            "--mart",
            mart.folder,
        ]
    )
    assert [table.read().inputFiles() for table in mart.tables] == files


def test_retry_loads_all_stranded_pairs_and_is_idempotent(spark, awkward_dir):
    mart = Mart(spark)
    pair_columns = ["query_text", "video_id"]
    retry_quarantined_rows(spark, awkward_dir, mart.folder)
    stranded_df = (
        pairs_ahead_of_details(spark, awkward_dir)
        .filter("outcome = 'stranded'")
        .select(pair_columns)
    )
    bridge_df = (
        mart.bridge.read().join(mart.topics.read(), "query_id").select(pair_columns)
    )
    assert (
        set()
        < set(collect_sorted_rows(stranded_df))
        <= set(collect_sorted_rows(bridge_df))
    )
    # Existing facts reference orphaned date keys up to 43, which must not be reused.
    assert mart.dates.read().filter("date_id BETWEEN 41 AND 43").isEmpty()
    before = collect_layer_rows(mart)
    retry_quarantined(mart, DEFAULT_LOAD_DATE)
    assert collect_layer_rows(mart) == before


def test_resumed_erasure_removes_all_channel_data_from_loaded_mart(
    spark, tmp_path, capsys
):
    video = {
        "video_title": "t",
        "video_duration": 1,
        "batch_id": 1,
        "viewcount": 1,
        "likecount": 1,
    }
    video["published_at"] = utc("2024-01-01")
    video_channel_pairs = [("moved", "kept"), ("moved", "banned"), ("other", "kept")]
    warehouse_dir = write_tables(
        tmp_path,
        takedown_channels=[{"channel_id": "banned"}],
        staged_videos=[
            {**video, "row_id": row_id, "video_id": video_id, "channel_id": channel_id}
            for row_id, (video_id, channel_id) in enumerate(video_channel_pairs)
        ],
        staged_channels=[
            {"row_id": row_id, "batch_id": 1, "channel_id": channel_id}
            for row_id, channel_id in enumerate(["kept", "banned"])
        ],
        staged_queries=[{"query_text": "tea", "video_id": "moved", "batch_id": 1}],
    )
    refresh_mart(spark, warehouse_dir, warehouse_dir)
    command = [
        "erase",
        "--input",
        warehouse_dir,
        "--staging",
        warehouse_dir,
        "--mart",
        warehouse_dir,
    ]
    with failing_write("dim_video_query"):
        main(command)
    main(command)
    assert (
        f"{warehouse_dir}/dim_video/version=1" in capsys.readouterr().out.splitlines()
    )

    tables = collect_layer_rows(Staging(spark, warehouse_dir)) | collect_layer_rows(
        Mart(spark, warehouse_dir)
    )
    assert {row[2] for row in tables.pop("erasure_log")} == {"banned", "moved"}
    tables_json = json.dumps(tables, default=str)
    assert "banned" not in tables_json and "moved" not in tables_json
    assert all(
        len(tables[name]) == 1
        for name in ("dim_query", "fact_video_stat", "rejected_rows")
    )


def test_erasure_into_new_folder_leaves_no_older_versions(spark, awkward_dir, tmp_path):
    erase_channels(spark, awkward_dir, str(tmp_path))
    assert {folder.name for folder in tmp_path.glob("*/version=*")} == {"version=1"}
    rerun_df = erase_channels(spark, awkward_dir, str(tmp_path))
    assert_matches_reference_sql(rerun_df, awkward_dir, "erase_channels")


def test_new_export_replaces_previous_export(spark, awkward_dir, empty_dir, tmp_path):
    previous_df = export_reporting_table(spark, awkward_dir, str(tmp_path))
    assert export_reporting_table(spark, empty_dir, str(tmp_path)).isEmpty()
    assert_matches_reference_sql(previous_df, awkward_dir, "export_reporting_table")
