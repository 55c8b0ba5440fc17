"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from reelmart.models.recommendations import recommend_topics_to_channels
from reelmart.operators.joins import lookup_join, tiled_join
from reelmart.operators.keys import find_new_members
from reelmart.operators.ordering import with_row_number
from reelmart.operators.similarity import find_similar_rows
from reelmart.plans.details import latest_details
from reelmart.plans.dimensions import (
    load_channels,
    build_new_date_rows,
    with_date_key,
    with_language_key,
)
from reelmart.plans.extraction import search_hits_by_topic
from reelmart.plans.requests import select_top_candidates
from reelmart.reports.calendar import monthly_publication_report
from reelmart.schemas import LANGUAGE_COLUMN
from reelmart.session import materialize
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import VIDEO, explode_raw_items, parse_valid_items
from reelmart.sources.warehouse import Mart, Staging
from tests.plans import (
    get_broadcast_join_keys,
    measure_broadcast_sizes,
    plans_of_writes,
)
from tests.tables import write_landing_file, make_response, video_item, write_tables


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_against_aggregate_uses_skew_join(spark, configure, how):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    ids_df = spark.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = spark.range(1000).groupBy((col("id") * 2).alias("key")).count()
    aggregated_df = (
        lookup_join(skewed_df, lookup_df, ["key"], how)
        .groupBy("key")
        .agg(F.max(F.hash("*")).alias("h"))
    )
    assert "skew=true" in get_final_plan(aggregated_df.filter("h = 0"))


def test_top_candidates_pushes_down_filters_and_limits_before_shuffle(
    spark, configure, sample_dir
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(select_top_candidates(spark, sample_dir))
    assert "EqualTo(kind,video)" in plan and "GreaterThanOrEqual(published_at," in plan
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_report_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, sample_dir
):
    plan = get_final_plan(monthly_publication_report(spark, sample_dir))
    assert "video_description" not in plan and "partial_min(struct(batch_id" in plan


def test_item_filters_do_not_reparse_response_body(spark, sample_dir):
    responses_df = Inputs(spark, sample_dir).responses(VIDEO)
    filtered_df = parse_valid_items(responses_df, VIDEO).filter(
        "viewcount > 5 AND video_duration < 600"
    )
    unfiltered_df = explode_raw_items(responses_df, VIDEO)
    assert get_final_plan(filtered_df).count("from_json") == get_final_plan(
        unfiltered_df
    ).count("from_json")


def test_reading_one_batch_prunes_partitions(spark, sample_dir):
    staging = Staging(spark)
    staging.pairs.append(Inputs(spark, sample_dir).staged_pairs)
    plan = get_final_plan(staging.read([3]).pairs)
    assert re.search(r"PartitionFilters: \[[^\]]*batch_id\S* = 3", plan)


def test_channel_existence_check_reads_only_key_column(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    mart = Mart(spark)
    mart.channels.create(inputs.prior_channels)
    load_channels(mart, inputs.staged_channels)
    plan = get_final_plan(mart.channels.keys_for(inputs.staged_videos, ["channel_id"]))
    assert "ReadSchema: struct<channel_id:string>" in plan


def test_row_number_distributes_hot_key_across_tasks(spark, like_a_cluster):
    numbered_df = with_row_number(
        spark.range(60_000).selectExpr("id", "0 AS key"), ["key"], ["id"]
    )
    partition_stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        F.count("position"), F.max("position")
    )
    assert max(row_count for _, row_count, _ in partition_stats_df.collect()) < 30_000


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("sizes", [(30_000, 2_000), (2_000, 30_000)])
def test_tiled_join_distributes_two_sided_skew_across_tasks(spark, sizes):
    left_df, right_df = (
        spark.range(n).selectExpr("id DIV 99999 AS key", f"id AS of_{n}") for n in sizes
    )
    row_counts = count_rows_per_partition(tiled_join(left_df, right_df, ["key"]))
    assert sum(row_counts) == 60_000_000 and max(row_counts) < sum(row_counts) / 3


def test_similarity_join_distributes_identical_sets_across_tasks(spark):
    df = spark.range(8_000).selectExpr("id", "array('a', 'b', 'c') AS elements")
    row_counts = count_rows_per_partition(find_similar_rows(df, 0.75))
    assert sum(row_counts) == 31_996_000 and max(row_counts) < sum(row_counts) / 3


def test_stored_details_are_filtered_to_requested_ids_before_aggregation(
    spark, tmp_path
):
    staging = Staging(spark)
    for response_id in range(2):
        items = [video_item(video_id, "c", str(response_id)) for video_id in "ab"]
        write_landing_file(
            tmp_path, "video_responses", [make_response(response_id, items)]
        )
        details = latest_details(Inputs(spark, write_tables(tmp_path)), staging)
    videos_df = details.videos_of(spark.range(1).selectExpr("chr(97 + id) AS video_id"))
    plan = get_final_plan(videos_df)
    assert re.search("partial_max.*LeftSemi.*Scan parquet", plan, re.DOTALL), plan
    assert videos_df.select("video_id", "viewcount").collect() == [("a", 1)]


def test_search_bodies_are_parsed_before_any_shuffle(spark, sample_dir):
    plan = get_final_plan(search_hits_by_topic(spark, sample_dir))
    assert not re.search(r"Aggregate.*\bbody#", plan)


def test_topic_recommendations_do_not_broadcast_links_channels_or_topics(
    spark, awkward_dir
):
    with plans_of_writes() as plans:
        assert not materialize(
            recommend_topics_to_channels(spark, awkward_dir)
        ).isEmpty()
    # Ranking broadcasts only one offset per partition, regardless of the row count.
    assert get_broadcast_join_keys(plans) <= {"_part"}


def materialize_days(spark, num_days):
    dates_df = spark.range(num_days).selectExpr(
        "id AS date_id", "date_from_unix_date(id) AS full_date"
    )
    return materialize(dates_df)


@pytest.mark.parametrize(
    "step", ["new days", "day keys", "new languages", "language keys"]
)
def test_small_dimension_broadcasts_use_little_memory(spark, step):
    language_expr = f"nullif(string(id), '0') AS {LANGUAGE_COLUMN}"
    videos_df = spark.range(5000).selectExpr(
        "timestamp_seconds(id * 86400) AS published_at", language_expr
    )
    languages_df = materialize(
        spark.range(3).selectExpr("id AS lang_id", language_expr)
    )
    joins_by_step = {
        "new days": lambda: build_new_date_rows(
            {"videos": videos_df}, materialize_days(spark, 3)
        ),
        "day keys": lambda: with_date_key(videos_df, materialize_days(spark, 3)),
        "new languages": lambda: find_new_members(
            videos_df, languages_df, LANGUAGE_COLUMN
        ),
        "language keys": lambda: with_language_key(videos_df, languages_df),
    }
    assert 0 < sum(measure_broadcast_sizes(joins_by_step[step]())) <= 2**20 + 2**10


def test_date_lookup_uses_skew_join_when_broadcast_is_disabled(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    videos_df = spark.range(90_000, numPartitions=8).selectExpr(
        "timestamp_seconds(if(id % 3 = 0, 0, id * 900)) AS published_at",
        "md5(string(id)) AS text",
    )
    joined_df = with_date_key(videos_df, materialize_days(spark, 9))
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("date_id").agg(F.max("text"))
    )
