"""Audits of staged batches and dry-run previews of mart loads."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    sequence,
    struct,
    when,
)

from reelmart.functions.expressions import is_distinct_from, total
from reelmart.functions.times import utc_day
from reelmart.operators.constraints import filter_valid_rows
from reelmart.operators.joins import lookup_join, union_by_name
from reelmart.plans.admission import (
    build_dimension_candidates,
    build_fact_candidates,
    quarantine,
)
from reelmart.plans.dimensions import get_channel_updates, load_channels, load_videos
from reelmart.rules import LANGUAGE_RULES, VIDEO_RULES
from reelmart.schemas import CHANNEL_TEXT_COLUMNS
from reelmart.session import run_concurrently
from reelmart.sources.inputs import Inputs
from reelmart.sources.warehouse import Mart

_PROFILED_TEXT_COLUMNS = (
    "video_id",
    "video_title",
    "video_description",
    "default_audio_language",
    "channel_id",
)
_PROFILED_NUMERIC_COLUMNS = ("viewcount", "likecount", "commentcount", "video_duration")


def preview_channel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each channel's upsert outcome as insert, update, same or untouched.

    Nothing is written. For a channel that is both stored and staged, two flags indicate whether
    the title and description would change.
    """
    inputs = Inputs(spark, data_dir)
    text_struct = struct(*CHANNEL_TEXT_COLUMNS)
    stored = inputs.prior_channels.select("channel_id", text_struct.alias("stored"))
    staged = get_channel_updates(inputs.staged_channels).select(
        "channel_id", text_struct.alias("staged")
    )
    old, new = col("stored"), col("staged")

    def has_changed(name: str) -> Column:
        return when(
            old.isNotNull() & new.isNotNull(), is_distinct_from(old[name], new[name])
        )

    outcome = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "untouched")
        .when(is_distinct_from(old, new), "update")
        .otherwise("same")
    )
    return stored.join(staged, "channel_id", "full").select(
        "channel_id",
        outcome.alias("outcome"),
        has_changed("channel_title").alias("title_changed"),
        has_changed("channel_description").alias("description_changed"),
    )


def preview_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that a load would reject, by batch, target table and reason.

    Facts are validated against loaded dimensions, so those are built in a temporary mart.
    """
    inputs = Inputs(spark, data_dir)
    mart = Mart(spark)
    mart.channels.create(inputs.prior_channels)
    run_concurrently(
        spark,
        partial(load_channels, mart, inputs.staged_channels),
        partial(load_videos, mart, inputs.staged_videos),
    )
    quarantine(
        mart,
        *build_dimension_candidates(mart, inputs.staged),
        *build_fact_candidates(mart, inputs.staged),
    )
    reasons = mart.rejects.read().withColumn("reason", explode("reasons"))
    return reasons.groupBy("batch_id", "target_table", "reason").agg(
        F.sum("copies").alias("refused_rows")
    )


def pairs_ahead_of_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return query-video pairs staged before any valid row for their video, with their outcome.

    Incremental loads quarantine these pairs. ``outcome`` is ``waiting`` while the video is missing,
    ``healed`` if the pair was staged again once the video had arrived, and ``stranded`` otherwise.
    A stranded pair reaches the bridge table only by retrying the quarantined rows.
    """
    inputs = Inputs(spark, data_dir)
    valid_videos = filter_valid_rows(inputs.staged_videos, VIDEO_RULES + LANGUAGE_RULES)
    videos = valid_videos.groupBy("video_id").agg(
        F.min("batch_id").alias("video_batch_id")
    )
    pairs = inputs.staged_pairs.groupBy("query_text", "video_id").agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    video_batch_id = col("video_batch_id")
    outcome = (
        when(video_batch_id.isNull(), "waiting")
        .when(video_batch_id > col("last_batch_id"), "stranded")
        .when(video_batch_id > col("first_batch_id"), "healed")
    )
    joined = lookup_join(pairs, videos, ["video_id"], "left")
    return joined.select(
        *pairs.columns, video_batch_id, outcome.alias("outcome")
    ).dropna(subset="outcome")


def batch_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's staged rows into new keys, existing keys and duplicates.

    The three counts sum to ``staged_rows`` for every staging table, showing how much of a run was
    new data. ``logged`` is false for a run that staged rows but never finished.
    """
    inputs = Inputs(spark, data_dir)
    key_counts = union_by_name(
        [
            _count_keys_per_run("staged_videos", inputs.staged_videos, ["video_id"]),
            _count_keys_per_run(
                "staged_channels", inputs.staged_channels, ["channel_id"]
            ),
            _count_keys_per_run(
                "staged_queries", inputs.staged_pairs, ["query_text", "video_id"]
            ),
        ]
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("batch_id")
    return key_counts.join(inputs.run_log, "batch_id", "left").select(
        "table_name",
        "batch_id",
        "staged_rows",
        "new_keys",
        (col("keys") - col("new_keys")).alias("known_keys"),
        (col("staged_rows") - col("keys")).alias("repeated_rows"),
        F.sum("new_keys").over(cumulative_window).alias("keys_so_far"),
        col("start_date").isNotNull().alias("logged"),
    )


def lost_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos and channels present in one staging table but missing from another in a run.

    A run stages the videos of its pairs and the channels of its videos, so the ids should match in
    both directions. ``check_foreign_keys`` misses such gaps if another run staged the same id.
    """
    inputs = Inputs(spark, data_dir)
    tables = dict(
        zip(("staged_videos", "staged_channels", "staged_queries"), inputs.staged)
    )

    def find_unmatched_ids(entity: str, left: str, right: str) -> DataFrame:
        key_columns = [
            "batch_id",
            lit(entity).alias("entity"),
            col(f"{entity}_id").alias("entity_id"),
        ]
        occurrences = union_by_name(
            tables[name].select(*key_columns, lit(name == left).alias("in_one"))
            for name in (left, right)
        )
        missing_from = when(bool_and("in_one"), right).when(~bool_or("in_one"), left)
        ids = occurrences.groupBy("batch_id", "entity", "entity_id").agg(
            missing_from.alias("missing_from")
        )
        return ids.dropna(subset="missing_from")

    unmatched_videos = find_unmatched_ids("video", "staged_queries", "staged_videos")
    return unmatched_videos.union(
        find_unmatched_ids("channel", "staged_videos", "staged_channels")
    )


def daily_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each calendar day had a run and staged at least half the baseline pair count.

    The baseline, ``usual_pairs``, is the average over the previous seven days, excluding days
    without a run. ``verdict`` is missed, low or ok; low often means that the API stopped responding
    mid-run.
    """
    inputs = Inputs(spark, data_dir)
    run_date = utc_day("start_date").alias("run_date")
    run_counts = inputs.run_log.groupBy(run_date).agg(count("*").alias("run_count"))
    pair_counts = (
        inputs.in_logged_runs(inputs.staged_pairs)
        .groupBy(run_date)
        .agg(count_distinct("query_text", "video_id").alias("pair_count"))
    )
    date_range = run_counts.agg(
        sequence(F.min("run_date"), F.max("run_date")).alias("days")
    )
    daily_counts = (
        date_range.select(explode("days").alias("run_date"))
        .join(run_counts, "run_date", "left")
        .join(pair_counts, "run_date", "left")
        .fillna(0)
    )
    # The unpartitioned window has only one row per calendar day, so seven rows cover a week.
    trailing_window = Window.orderBy("run_date").rowsBetween(-7, -1)
    baseline = avg(when(col("run_count") > 0, col("pair_count"))).over(trailing_window)
    status = (
        when(col("run_count") == 0, "missed")
        .when(col("pair_count") < col("usual_pairs") / 2, "low")
        .otherwise("ok")
    )
    return daily_counts.withColumn("usual_pairs", baseline).withColumn(
        "verdict", status
    )


def profile_staged_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staged videos by run and column: null and distinct counts, min/max value or length.

    A sudden shift between runs suggests a change in the API or the extraction logic. Counts are
    exact.
    """

    def build_struct(name: str, text: Column, size: Column) -> Column:
        return struct(
            lit(name).alias("column_name"),
            text.cast("string").alias("text"),
            size.cast("bigint").alias("size"),
        )

    structs = [
        build_struct(name, col(name), length(name)) for name in _PROFILED_TEXT_COLUMNS
    ]
    structs += [
        build_struct(name, lit(None), col(name)) for name in _PROFILED_NUMERIC_COLUMNS
    ]
    return (
        Inputs(spark, data_dir)
        .staged_videos.select("batch_id", inline(array(*structs)))
        .groupBy("batch_id", "column_name", "text", "size")
        .agg(count("*").alias("copies"))
        .groupBy("batch_id", "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            total(when(col("size").isNull(), col("copies"))).alias("null_count"),
            count("size").alias("distinct_count"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )


def _count_keys_per_run(
    table_name: str, df: DataFrame, key_columns: list[str]
) -> DataFrame:
    # Aggregate first so the window has one row per key and run, regardless of duplicates.
    run_keys = df.groupBy("batch_id", *key_columns).agg(count("*").alias("copies"))
    is_new = col("batch_id") == F.min("batch_id").over(Window.partitionBy(*key_columns))
    return (
        run_keys.withColumn("is_new", is_new)
        .groupBy(lit(table_name).alias("table_name"), "batch_id")
        .agg(
            F.sum("copies").alias("staged_rows"),
            count("*").alias("keys"),
            count_if("is_new").alias("new_keys"),
        )
    )
