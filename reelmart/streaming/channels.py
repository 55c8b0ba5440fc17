"""Streaming jobs over channel responses. All state is held in the persisted tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    max_by,
    min_by,
    struct,
    unix_seconds,
    when,
)

from reelmart.functions.times import SECONDS_PER_HOUR
from reelmart.operators.joins import union_by_name
from reelmart.operators.ordering import with_previous
from reelmart.plans.admission import LoadCandidates, quarantine
from reelmart.plans.staging import quarantine_responses
from reelmart.rules import CHANNEL_RULES
from reelmart.schemas import CHANNEL_TEXT_COLUMNS
from reelmart.session import materialize, run_concurrently, ensure_min_partitions
from reelmart.settings import MIN_SUBSCRIBERS
from reelmart.sources.arrivals import (
    for_each_micro_batch,
    update_dedup_state,
    response_stream,
)
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import (
    CHANNEL,
    ITEM_KEY,
    ITEM_ORDER,
    filter_valid_items,
    checked_items,
    get_latest_items,
    rejected,
    parse_valid_items,
)
from reelmart.sources.warehouse import Mart, Staging, Streams

_CHANNEL_HOUR_KEY = ("channel_id", "hour")


def stream_channel_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert channel responses into a channel dimension seeded from the prior one.

    Each row stores its fetch time, so a late-arriving response never overwrites a newer one.
    """
    inputs = Inputs(spark, data_dir)
    streams = Streams(spark, output_dir)
    folder = streams.folder
    dimension = streams.channels
    key = ["channel_id"]
    if not dimension.exists():
        dimension.create(union_by_name([inputs.prior_channels, dimension.read()]))

    def process_batch(batch_df: DataFrame) -> None:
        validated = materialize(checked_items(ensure_min_partitions(batch_df), CHANNEL))
        items = filter_valid_items(validated).select(
            "batch_id", *dimension.schema.names
        )
        candidates = LoadCandidates(dimension, items, CHANNEL_RULES)
        run_concurrently(
            spark,
            partial(dimension.upsert, get_latest_items(candidates.admitted(), key)),
            partial(
                quarantine_responses,
                Staging(spark, folder),
                rejected(validated, CHANNEL),
            ),
            partial(quarantine, Mart(spark, folder), candidates),
        )

    for_each_micro_batch(
        response_stream(inputs, CHANNEL, folder), process_batch, folder, dimension.name
    )
    updated_at = col("fetched_at").alias("updated_at")
    return dimension.read().select("channel_id", *CHANNEL_TEXT_COLUMNS, updated_at)


def stream_subscriber_crossings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_subscribers: int = MIN_SUBSCRIBERS,
) -> DataFrame:
    """Track which channels reach or fall below the subscriber threshold.

    A late reading can fall between any two existing ones, so all readings are stored. Crossings are
    aggregated per hour, so a micro-batch recomputes only the affected hours rather than a channel's
    full history.
    """
    inputs = Inputs(spark, data_dir)
    streams = Streams(spark, output_dir)
    folder = streams.folder
    history = streams.readings
    crossings = streams.crossings
    hour = floor(unix_seconds("fetched_at") / SECONDS_PER_HOUR).alias("hour")
    eligible = (col("subscriber_count") >= min_subscribers).alias("eligible")

    def process_batch(batch_df: DataFrame) -> None:
        items = parse_valid_items(ensure_min_partitions(batch_df), CHANNEL)
        readings = materialize(
            items.select("channel_id", hour, eligible, *ITEM_ORDER).distinct()
        )
        crossings.upsert(
            _count_crossings_per_hour(
                update_dedup_state(history, readings, ITEM_KEY, "hour")
            )
        )

    for_each_micro_batch(
        response_stream(inputs, CHANNEL, folder), process_batch, folder, crossings.name
    )
    return _count_crossings_per_channel(crossings.read())


def _count_crossings_per_hour(readings: DataFrame) -> DataFrame:
    """Count ``eligible`` transitions per channel and hour, and record the first and last state."""
    lagged = with_previous(readings, _CHANNEL_HOUR_KEY, ITEM_ORDER, ["eligible"])
    current = col("eligible")
    previous = col("previous.eligible")
    return lagged.groupBy(*_CHANNEL_HOUR_KEY).agg(
        count("*").alias("readings"),
        count_if(current & ~previous).alias("rises"),
        count_if(previous & ~current).alias("falls"),
        max_by(current, struct(*ITEM_ORDER)).alias("eligible"),
        F.max(when(current != previous, col("fetched_at"))).alias("last_crossed_at"),
        F.min("fetched_at").alias("first_at"),
        min_by(current, struct(*ITEM_ORDER)).alias("first_eligible"),
    )


def _count_crossings_per_channel(hourly_crossings: DataFrame) -> DataFrame:
    """Sum each channel's hourly crossings, adding those that occur across hour boundaries."""
    channel_window = Window.partitionBy("channel_id").orderBy("hour")
    lagged = hourly_crossings.withColumn("before", lag("eligible").over(channel_window))
    current = col("first_eligible")
    previous = col("before")
    crossed_at = coalesce("last_crossed_at", when(current != previous, col("first_at")))
    return lagged.groupBy("channel_id").agg(
        F.sum("readings").alias("readings"),
        (F.sum("rises") + count_if(current & ~previous)).alias("rises"),
        (F.sum("falls") + count_if(previous & ~current)).alias("falls"),
        max_by("eligible", "hour").alias("eligible"),
        F.max(crossed_at).alias("last_crossed_at"),
    )
