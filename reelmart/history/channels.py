"""Channel history across runs, which the SCD Type 1 channel dimension does not retain.

Staged rows are first deduplicated to one per channel and run. This bounds each channel's window
partition by the number of runs, regardless of how often the channel was staged.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
)

from reelmart.functions.expressions import is_distinct_from
from reelmart.functions.times import utc_day
from reelmart.operators.joins import lookup_join
from reelmart.operators.picking import last_per_key
from reelmart.schemas import CHANNEL_TEXT_COLUMNS
from reelmart.sources.inputs import Inputs
from reelmart.sources.warehouse import Mart


def subscriber_readings(inputs: Inputs) -> DataFrame:
    """Return each channel's latest non-null ``subscriber_count`` per logged run, with run start."""
    with_counts_df = inputs.staged_channels.filter(col("subscriber_count").isNotNull())
    latest_per_run_df = last_per_key(
        with_counts_df, ["channel_id", "batch_id"], ["row_id"], ["subscriber_count"]
    )
    return inputs.in_logged_runs(latest_per_run_df)


def channel_title_history(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Write every version of each channel's title and description with its validity range.

    This is the SCD Type 2 form of the channel dimension, built from the latest row in each run.
    ``to_batch_id`` is the batch where the next version starts, or null for the current version.
    """
    staged_df = Inputs(spark, data_dir).staged_channels
    latest_per_run_df = last_per_key(
        staged_df, ["channel_id", "batch_id"], ["row_id"], CHANNEL_TEXT_COLUMNS
    )
    channel_window = Window.partitionBy("channel_id").orderBy("batch_id")
    tracked_cols = struct(*CHANNEL_TEXT_COLUMNS)
    flagged_df = latest_per_run_df.withColumn(
        "starts", is_distinct_from(tracked_cols, lag(tracked_cols).over(channel_window))
    )
    versions_df = flagged_df.filter("starts").withColumns(
        {
            "version_no": row_number().over(channel_window),
            "from_batch_id": col("batch_id"),
            "to_batch_id": lead("batch_id").over(channel_window),
        }
    )
    table = Mart(spark, mart_dir).channel_versions
    table.replace(versions_df)
    return table.read()


def channel_daily_subscribers(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Write a subscriber count per channel and day, forward-filling days without a snapshot.

    The series has no gaps between a channel's first and last snapshot, so it can be summed by day.
    ``days_stale`` is the number of days since the count was observed.
    """
    snapshots_df = subscriber_readings(Inputs(spark, data_dir)).withColumn(
        "day", utc_day("start_date")
    )
    channel_window = Window.partitionBy("channel_id").orderBy("day", "batch_id")
    # A snapshot superseded on the same day is valid for 0 days and is filtered out.
    days_valid = coalesce(datediff(lead("day").over(channel_window), "day"), lit(1))
    daily_df = (
        snapshots_df.withColumn("lasts", days_valid)
        .filter(col("lasts") > 0)
        .withColumn("days_stale", explode(sequence(lit(0), col("lasts") - 1)))
        .withColumn("snapshot_date", date_add("day", "days_stale"))
    )
    table = Mart(spark, mart_dir).daily_subscribers
    table.replace(daily_df)
    return table.read()


def subscribers_at_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video with its channel's last known subscriber count as of publication.

    A later count would include the subscribers that the video itself attracted. The count is null
    if no logged run had observed the channel by then.
    """
    inputs = Inputs(spark, data_dir)
    snapshot = struct("start_date", "batch_id", "subscriber_count")
    # One entry per run keeps the arrays small and turns the as-of join into a many-to-one lookup.
    timelines_df = (
        subscriber_readings(inputs)
        .groupBy("channel_id")
        .agg(collect_list(snapshot).alias("readings"))
    )
    videos_df = inputs.first_videos("channel_id", "published_at")
    prior_snapshots = F.filter(
        "readings", lambda entry: entry["start_date"] <= col("published_at")
    )
    return (
        lookup_join(videos_df, timelines_df, ["channel_id"], "left")
        .withColumn("reading", array_max(prior_snapshots))
        .select(
            "video_id",
            "channel_id",
            "published_at",
            "reading.subscriber_count",
            col("reading.start_date").alias("read_at"),
        )
    )


def channel_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of channels first seen in the same week.

    Low retention means that searches mostly return one-off channels. Weeks start on Monday, and
    only logged runs are included.
    """
    inputs = Inputs(spark, data_dir)
    week_start = trunc(utc_day("start_date"), "week")
    channel_weeks_df = (
        inputs.in_logged_runs(inputs.staged_channels.select("channel_id", "batch_id"))
        .groupBy("channel_id")
        .agg(collect_set(week_start).alias("weeks"))
    )
    activity_df = channel_weeks_df.select(
        array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    return (
        activity_df.groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active_channels"))
        .withColumn(
            "cohort_size",
            F.max("active_channels").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_channels") / col("cohort_size"))
    )
