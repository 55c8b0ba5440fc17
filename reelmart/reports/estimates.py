"""Approximate reports that may trade a bounded error for a single pass and a small shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from reelmart.functions.expressions import total
from reelmart.functions.text import tag_set
from reelmart.operators.joins import union_by_name
from reelmart.schemas import LANGUAGE_COLUMN
from reelmart.settings import SEARCH_KIND
from reelmart.sources.inputs import Inputs

# 2^14 registers give a standard error of 0.8%; low-cardinality sketches stay small and exact.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_views": 0.5, "p90_views": 0.9, "p99_views": 0.99}


def approx_topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct videos and channels in the search index, per topic and overall.

    The overall row has a null ``query_text`` and is the union of the per-topic HyperLogLog sketches.
    """
    candidates = Inputs(spark, data_dir).search_candidates.filter(
        col("kind") == SEARCH_KIND
    )
    id_columns = {"approx_videos": "video_id", "approx_channels": "channel_id"}
    # HLL sketches ignore empty strings, which are valid ids here, so append a suffix to every id.
    sketches = [
        hll_sketch_agg(concat(column, lit(".")), _SKETCH_BITS).alias(name)
        for name, column in id_columns.items()
    ]
    per_topic = candidates.groupBy("query_text").agg(
        count("*").alias("row_count"), *sketches
    )
    overall = per_topic.agg(
        total("row_count").alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in id_columns),
    )
    return union_by_name([per_topic, overall]).withColumns(
        {name: hll_sketch_estimate(name) for name in id_columns}
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of latest view counts per audio language.

    These serve as benchmarks for individual videos. Each is an observed view count with a relative
    rank error of at most 0.01%.
    """
    videos = (
        Inputs(spark, data_dir)
        .latest_videos(LANGUAGE_COLUMN, "viewcount")
        .dropna(subset="viewcount")
    )
    quantiles = percentile_approx(
        "viewcount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return videos.groupBy(LANGUAGE_COLUMN).agg(
        count("*").alias("video_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, share: float = 0.0015
) -> DataFrame:
    """Return tags that account for at least ``share`` of all tag occurrences in staging.

    The counts are exact. Partial aggregation already limits the shuffle to each task's distinct
    tags, so a sketch would save little.
    """
    staged = Inputs(spark, data_dir).staged_videos
    tag_counts = (
        staged.select(explode(tag_set("tags")).alias("tag_text"))
        .groupBy("tag_text")
        .agg(count("*").alias("approx_count"))
    )
    total_occurrences = tag_counts.agg(F.sum("approx_count")).scalar()
    return tag_counts.filter(col("approx_count") >= share * total_occurrences)
