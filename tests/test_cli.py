import pytest

from reelmart.catalog import JOBS
from reelmart.cli import main
from reelmart.plans.selection import read_watermark
from reelmart.sources.warehouse import Mart, Staging
from tests.tables import collect_layer_rows, collect_sorted_rows, utc


def test_extract_load_check_and_report(spark, awkward_dir, tmp_path):
    warehouse_dir = str(tmp_path / "house")
    report_dir = str(tmp_path / "report")
    assert (
        main(
            [
                "extract",
                "--input",
                awkward_dir,
                "--staging",
                warehouse_dir,
                "--batches",
                "10",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "load-mart",
                "--staging",
                warehouse_dir,
                "--mart",
                warehouse_dir,
                "--load-date=2025-01-02",
            ]
        )
        == 0
    )
    assert main(["check-mart", "--mart", warehouse_dir]) == 0
    facts_df = (
        Mart(spark, warehouse_dir)
        .video_facts.read()
        .selectExpr("batch_id", "string(created_at)")
    )
    assert collect_sorted_rows(facts_df.distinct()) == [(10, "2025-01-02")]

    main(
        [
            "run",
            "top_videos_per_topic",
            "--input",
            warehouse_dir,
            "--output",
            report_dir,
            "--set",
            "count=1",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(report_dir).select("view_rank").distinct()
    ) == [(1,)]


def test_daily_run_extends_prior_mart_and_check_reports_its_violations(
    spark, awkward_dir, tmp_path, capsys
):
    folder_args = [
        "--input",
        awkward_dir,
        "--prior",
        awkward_dir,
        "--staging",
        str(tmp_path),
    ]
    main(
        [
            "daily-run",
            *folder_args,
            "--mart",
            str(tmp_path),
            "--started-at",
            "2024-03-11T06:00",
        ]
    )
    assert read_watermark(Mart(spark, str(tmp_path)).run_log.read()) == utc(
        "2024-03-11 06:00"
    )
    assert main(["check-mart", "--mart", str(tmp_path)]) == 1
    assert "dim_date: unique full_date" in capsys.readouterr().out


def test_mart_can_be_compacted_and_queried_after_catch_up(
    spark, awkward_dir, tmp_path, capsys
):
    warehouse_dir = str(tmp_path / "house")
    output_dir = str(tmp_path / "result")
    main(
        [
            "catch-up",
            "--input",
            awkward_dir,
            "--staging",
            warehouse_dir,
            "--mart",
            warehouse_dir,
        ]
    )
    assert "[9, 10, 11, 12]" in capsys.readouterr().out
    main(["retry-quarantined", "--mart", warehouse_dir])
    layers = Staging(spark, warehouse_dir), Mart(spark, warehouse_dir)
    rows_before = [collect_layer_rows(layer) for layer in layers]
    main(["compact", "--folder", warehouse_dir])
    assert [collect_layer_rows(layer) for layer in layers] == rows_before
    assert (
        f"{warehouse_dir}/dim_video/version=1" in capsys.readouterr().out.splitlines()
    )

    pairs_sql = "SELECT video_id, query_text FROM dim_video_query JOIN dim_query USING (query_id)"
    main(["sql", pairs_sql, "--folder", warehouse_dir, "--output", output_dir])
    loadable_df = (
        layers[0].pairs.read().join(layers[1].videos.read(), "video_id", "left_semi")
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == collect_sorted_rows(
        loadable_df.drop("batch_id").distinct()
    )


def test_list_shows_every_job_with_its_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS) and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_describe_shows_job_description_and_parameters(capsys):
    main(["describe", "top_videos_per_topic"])
    output = capsys.readouterr().out
    assert output.startswith("The most viewed videos") and output.endswith("count=10\n")


def test_rejects_unknown_parameter(spark, empty_dir):
    with pytest.raises(SystemExit, match="count"):
        main(["run", "top_videos_per_topic", "--input", empty_dir, "--set", "size=1"])


@pytest.mark.parametrize("command", ["check-mart", "retry-quarantined"])
def test_rejects_folder_without_mart(spark, tmp_path, command):
    with pytest.raises(FileNotFoundError, match="no mart"):
        main([command, "--mart", str(tmp_path / "mistyped")])
