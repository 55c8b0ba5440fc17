from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from reelmart.plans.staging import stage_items
from reelmart.session import materialize, get_shared_dir, run_concurrently
from reelmart.sources.table import KeyedTable, Table
from tests.tables import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a folder"), "numbers", "id bigint")


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df)]


def make_failing_df(spark):
    id_col = when(col("id") < 150, col("id")).otherwise(raise_error(lit("lost disk")))
    return spark.range(100, 200, numPartitions=2).select(id_col.alias("id"))


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint")] and table.read().isEmpty()


def test_create_does_not_overwrite_existing_table(spark, table):
    table.create()
    table.create(spark.range(3))
    assert table.exists() and table.read().isEmpty()
    assert (
        spark.read.parquet(table.path).schema["id"].dataType.simpleString() == "bigint"
    )


def test_appends_get_sequential_load_numbers(spark, table):
    table.create()
    table.append(spark.range(1))
    table.append(table.missing(spark.range(3), ["id"]))
    assert collect_sorted_rows(table.read_numbered()) == [(0, 1), (1, 2), (2, 2)]


def test_read_newest_scans_only_latest_non_empty_load(spark, table):
    assert ids(table.read_newest()) == []
    table.append(spark.range(2))
    table.append(spark.range(0))
    assert ids(table.read_newest()) == [0, 1]
    table.append(spark.range(2, 4))
    table.append(spark.range(0))
    assert ids(table.read_newest()) == [2, 3]
    assert all("load_no=3" in file for file in table.read_newest().inputFiles())


def test_row_ids_increase_across_empty_loads_and_compaction(spark, tmp_path):
    schema = "row_id bigint, batch_id bigint, response_id bigint, item_no int"
    staging_table = Table(spark, str(tmp_path), "items", schema, ["batch_id"])

    def stage_batch(batch_id):
        items_df = spark.range(3).selectExpr(
            f"{batch_id} AS batch_id", "id AS response_id", "0 AS item_no"
        )
        stage_items(staging_table, items_df, [batch_id])

    for batch_id in (2, 1, 1, 4):
        stage_batch(batch_id)
    staging_table.compact()
    stage_batch(3)
    rows = collect_sorted_rows(staging_table.read().select("row_id", "batch_id"))
    assert [batch_id for _, batch_id in sorted(dict(rows).items())] == [2] * 3 + [
        1
    ] * 3 + [4] * 3 + [3] * 3


def test_replace_from_same_table_preserves_reader_snapshot(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    table.append(spark.range(1))
    assert ids(snapshot_df) == [0, 1] and ids(table.read()) == [0, 10, 11]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged_and_writable(spark, table, write):
    table.append(spark.range(2))
    with pytest.raises(Exception, match="lost disk"):
        write(table, make_failing_df(spark))
    assert ids(table.read()) == [0, 1]
    table.append(spark.range(2, 3))
    assert ids(table.read()) == [0, 1, 2]


def test_read_ignores_uncommitted_files(spark, table):
    table.append(spark.range(2))
    writer_without_marker = spark.range(5, 9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{table.path}/version=1/load_no=2")
    writer_without_marker.parquet(f"{table.path}/version=2/load_no=1")
    assert ids(table.read()) == [0, 1]


def test_compaction_preserves_rows_and_reports_superseded_versions(spark, table):
    table.append(spark.range(2))
    table.compact()
    assert table.superseded() == []
    table.append(spark.range(1, 3))
    table.compact()
    assert ids(table.read()) == [0, 1, 1, 2] and len(table.read().inputFiles()) == 1
    assert table.superseded() == [f"{table.path}/version=1"]


def test_upsert_writes_only_changes_until_compaction_threshold(spark, tmp_path):
    names_table = KeyedTable(
        spark, str(tmp_path), "names", "id bigint, name string", ["id"]
    )
    names_table.create(spark.range(3).withColumn("name", lit("old")))
    names_table.upsert(spark.range(2, 4).withColumn("name", lit(None)))
    assert collect_sorted_rows(names_table.read()) == [
        (0, "old"),
        (1, "old"),
        (2, None),
        (3, None),
    ]
    assert names_table.read_numbered().count() == 5 and names_table.superseded() == []

    for i in range(15):
        names_table.upsert(
            spark.range(1, numPartitions=1).withColumn("name", lit(str(i)))
        )
    assert collect_sorted_rows(names_table.read()) == [
        (0, "14"),
        (1, "old"),
        (2, None),
        (3, None),
    ]
    assert (
        names_table.read_numbered().count() == 5 and len(names_table.superseded()) == 1
    )


def test_ordered_upsert_ignores_stale_updates(spark, tmp_path):
    seen_table = KeyedTable(
        spark, str(tmp_path), "seen", "id bigint, at int", ["id"], order=["at"]
    )
    seen_table.upsert(spark.range(2).withColumn("at", lit(5)))
    seen_table.upsert(spark.range(1, 3).withColumn("at", lit(4)))
    assert collect_sorted_rows(seen_table.read()) == [(0, 5), (1, 5), (2, 4)]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_raises_after_other_steps_finish(spark, table):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: table.append(spark.range(1)))
    assert ids(table.read()) == [0]


def test_large_table_keys_are_prefiltered_for_small_batch(spark, tmp_path):
    def make_videos(start, end):
        return spark.range(start, end).selectExpr(
            "md5(string(id)) AS video_id", "id AS query_id"
        )

    pairs_table = Table(
        spark, str(tmp_path), "pairs", "video_id string, query_id bigint"
    )
    pairs_table.create(make_videos(0, 200_000))
    batch_df = make_videos(199_900, 200_050)
    key_cols = ["video_id", "query_id"]
    assert 100 <= pairs_table.keys_for(batch_df, key_cols).count() < 200
    assert (
        100 <= pairs_table.keys_for(batch_df.select("video_id"), key_cols).count() < 200
    )
    assert collect_sorted_rows(
        pairs_table.missing(batch_df, key_cols)
    ) == collect_sorted_rows(make_videos(200_000, 200_050))


def test_missing_wide_does_not_shuffle_existing_rows(spark, tmp_path, capsys):
    def make_videos(start, end):
        ids_df = spark.range(start, end).selectExpr(
            "md5(string(nullif(id, 200001))) AS video_id"
        )
        return ids_df.selectExpr("video_id", "repeat(video_id, 30) AS text")

    videos_table = Table(spark, str(tmp_path), "videos", "video_id string")
    videos_table.create(make_videos(0, 200_000))
    new_df = make_videos(200_000, 200_020).union(make_videos(200_000, 200_003))
    missing_df = videos_table.missing_wide(
        make_videos(195_000, 200_000).union(new_df), "video_id"
    )
    assert sorted(missing_df.collect(), key=str) == sorted(new_df.collect(), key=str)
    missing_df.explain("formatted")
    plan_lines = capsys.readouterr().out.splitlines()
    shuffles = [
        line
        for line in plan_lines
        if "ShuffleQueryStage" in line and "sizeInBytes" in line
    ]
    assert shuffles and not any("MiB" in line for line in shuffles)


def test_existing_keys_match_narrower_integer_type(spark, tmp_path, monkeypatch):
    runs_table = Table(spark, str(tmp_path), "runs", "batch_id bigint")
    runs_table.create(spark.range(50).toDF("batch_id"))
    incoming_df = spark.range(51).selectExpr("int(id) AS batch_id")
    assert collect_sorted_rows(runs_table.missing(incoming_df, ["batch_id"])) == [(50,)]
    monkeypatch.setattr("reelmart.sources.table._LARGE_TABLE_BYTES", 0)
    assert collect_sorted_rows(runs_table.missing(incoming_df, ["batch_id"])) == [(50,)]


def test_table_size_excludes_in_progress_writes(spark, tmp_path):
    runs_table = Table(spark, str(tmp_path), "runs", "id bigint")
    runs_table.create(spark.range(3))
    in_progress_dir = tmp_path / "runs" / "version=1" / "load_no=2" / "_temporary"
    in_progress_dir.mkdir(parents=True)
    (in_progress_dir / "part-00000").write_bytes(bytes(3 * 2**20))
    assert not runs_table.is_large()
