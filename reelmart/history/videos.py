"""Changes to videos after they were first seen, which the insert-only mart does not capture."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    lag,
    struct,
    when,
)

from reelmart.functions.expressions import is_distinct_from
from reelmart.functions.times import days_between
from reelmart.operators.joins import lookup_join, semi_join
from reelmart.operators.ordering import with_previous
from reelmart.operators.picking import last_per_key, top_n_per_key
from reelmart.plans.selection import get_latest_run_start
from reelmart.schemas import STAGING_ORDER, VIDEO_COUNT_COLUMNS
from reelmart.sources.inputs import Inputs
from reelmart.sources.warehouse import Mart, collect_batch_ids, in_batches

_EDITABLE_COLUMNS = (
    "video_title",
    "video_description",
    "default_audio_language",
    "tags",
)


def video_edit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change of title, description, language or tags between a video's successive rows.

    Each output row has the column name and both row ids, which can be used to look up the old and
    new values. Comparisons are exact and null-safe, and tag order matters.
    """
    videos_df = Inputs(spark, data_dir).staged_videos.select(
        "video_id", *STAGING_ORDER, *_EDITABLE_COLUMNS
    )
    lagged_df = with_previous(
        videos_df, ["video_id"], STAGING_ORDER, ["row_id", *_EDITABLE_COLUMNS]
    )
    changed_cols = [
        when(is_distinct_from(col(name), col("previous")[name]), name)
        for name in _EDITABLE_COLUMNS
    ]
    return lagged_df.filter(col("previous").isNotNull()).select(
        "row_id",
        explode(array_compact(array(*changed_cols))).alias("column_name"),
        "video_id",
        "batch_id",
        col("previous.row_id").alias("previous_row_id"),
    )


def load_fact_video_run(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Upsert each video's latest counts per logged run into the snapshot fact table.

    This preserves the count history that staging compaction discards. The load is incremental: it
    reads only runs missing from the fact table, plus rows of any run inserted since the last load.
    """
    inputs = Inputs(spark, data_dir)
    fact_table = Mart(spark, mart_dir).video_snapshots
    max_row_id_by_batch = dict(
        fact_table.read_numbered().groupBy("batch_id").agg(F.max("row_id")).collect()
    )
    is_new = in_batches(
        [
            batch_id
            for batch_id in collect_batch_ids(inputs.run_log)
            if batch_id not in max_row_id_by_batch
        ]
    )
    if max_row_id_by_batch:
        is_new |= col("row_id") > max(max_row_id_by_batch.values())
    key_cols = ["video_id", "batch_id"]
    value_cols = ["row_id", "channel_id", *VIDEO_COUNT_COLUMNS]
    snapshots_df = last_per_key(
        inputs.staged_videos.filter(is_new), key_cols, ["row_id"], value_cols
    )
    fact_table.upsert(
        inputs.in_logged_runs(snapshots_df).withColumnRenamed("start_date", "seen_at")
    )
    return fact_table.read()


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and daily views gained between successive logged runs containing a video.

    The fact table keeps only first-seen counts, so growth is computed from staging. Growth can be
    negative, and the daily rate is null if no time elapsed.
    """
    inputs = Inputs(spark, data_dir)
    with_counts_df = inputs.staged_videos.filter(col("viewcount").isNotNull())
    # Deduplicate to one row per run to keep the window small even for heavily duplicated videos.
    latest_per_run_df = last_per_key(
        with_counts_df, ["video_id", "batch_id"], ["row_id"], ["viewcount"]
    )
    video_window = Window.partitionBy("video_id").orderBy("batch_id")
    snapshots_df = inputs.in_logged_runs(latest_per_run_df).withColumn(
        "previous",
        lag(struct("batch_id", "viewcount", "start_date")).over(video_window),
    )
    views_gained = col("viewcount") - col("previous.viewcount")
    elapsed_days = days_between("previous.start_date", "start_date")
    return snapshots_df.filter(col("previous").isNotNull()).select(
        "video_id",
        "batch_id",
        col("previous.batch_id").alias("previous_batch_id"),
        "viewcount",
        views_gained.alias("views_gained"),
        when(elapsed_days > 0, views_gained / elapsed_days).alias("views_per_day"),
    )


def trending_videos_per_topic(
    spark: SparkSession, data_dir: str, count: int = 5, within_days: float = 3
) -> DataFrame:
    """Return the top videos per topic, ranked by their latest daily view growth.

    Only snapshots taken at most ``within_days`` before the latest logged run are considered.
    """
    inputs = Inputs(spark, data_dir)
    run_age_days = days_between(
        "start_date", get_latest_run_start(inputs.run_log).scalar()
    )
    recent_growth_df = semi_join(
        video_view_growth(spark, data_dir),
        inputs.run_log.filter(run_age_days <= within_days),
        ["batch_id"],
    )
    latest_growth_df = last_per_key(
        recent_growth_df, ["video_id"], ["batch_id"], ["viewcount", "views_per_day"]
    )
    trending_df = lookup_join(
        inputs.distinct_pairs(),
        latest_growth_df.filter(col("views_per_day") > 0),
        ["video_id"],
    )
    order_by = [desc("views_per_day"), "video_id"]
    ranked_df = top_n_per_key(
        trending_df, ["query_text"], order_by, count, "trend_rank"
    )
    return ranked_df.select("query_text", "trend_rank", *latest_growth_df.columns)
