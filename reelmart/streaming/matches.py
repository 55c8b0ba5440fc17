"""Interval join between the search hit stream and the video details stream.

Either side can be arbitrarily late, so no watermark could evict stream-stream join state. Both
sides are stored in a table instead, and each micro-batch reads only the time range it can match.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, unix_micros

from reelmart.functions.times import MICROS_PER_SECOND
from reelmart.operators.joins import union_by_name, tiled_join
from reelmart.plans.selection import filter_first_page
from reelmart.session import materialize, run_concurrently
from reelmart.sources.arrivals import run_available_now, response_stream
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import ITEM_KEY, SEARCH, VIDEO, parse_valid_items
from reelmart.sources.warehouse import Streams


def stream_match_hits_to_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_seconds: int = 3600,
) -> DataFrame:
    """Match each first-page hit with its video's details fetched within ``max_seconds`` of it.

    The result shows a video's view count at the time a search ranked it. Either side may arrive
    first, and each match is written exactly once.
    """
    inputs = Inputs(spark, data_dir)
    streams = Streams(spark, output_dir)
    folder = streams.folder
    join_state = streams.matchable_items
    matches = streams.matches
    tolerance_micros = max_seconds * MICROS_PER_SECOND

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        items = materialize(batch_df.distinct())
        earliest, latest = items.agg(
            F.min("fetched_micros"), F.max("fetched_micros")
        ).first()
        if earliest is None:
            return
        in_time_range = col("fetched_micros").between(
            earliest - tolerance_micros, latest + tolerance_micros
        )
        new_items = join_state.missing(items, ["is_hit", *ITEM_KEY], in_time_range)
        join_state.append(new_items.withColumn("arrival_no", lit(micro_batch_id)))
        # A micro-batch replayed after a failure may have already written its matches.
        if matches.read().filter(col("arrival_no") == micro_batch_id).isEmpty():
            matches.append(
                _find_new_matches(
                    join_state.read().filter(in_time_range),
                    micro_batch_id,
                    tolerance_micros,
                )
            )

    searches, videos = run_concurrently(
        spark,
        *(partial(response_stream, inputs, kind, folder) for kind in (SEARCH, VIDEO))
    )
    hits = filter_first_page(parse_valid_items(searches, SEARCH)).withColumn(
        "is_hit", lit(True)
    )
    details = parse_valid_items(videos, VIDEO).withColumn("is_hit", lit(False))
    combined = union_by_name([hits, details]).withColumn(
        "fetched_micros", unix_micros("fetched_at")
    )
    matchable = combined.select(
        [name for name in join_state.schema.names if name in combined.columns]
    )
    run_available_now(
        matchable.writeStream.foreachBatch(process_batch), folder, matches.name
    )
    return matches.read().drop("arrival_no")


def _find_new_matches(
    items: DataFrame, micro_batch_id: int, tolerance_micros: int
) -> DataFrame:
    """Return the matches with at least one side from the given micro-batch."""

    def to_time_bucket(micros: Column) -> Column:
        return floor(micros / (2 * tolerance_micros + 1))

    # A time bucket in the join key avoids joining a frequently fetched video to its full history.
    micros = col("fetched_micros")
    hits = items.filter("is_hit").select(
        col("response_id").alias("search_response_id"),
        col("item_no").alias("hit_no"),
        col("arrival_no").alias("hit_arrival_no"),
        micros.alias("hit_micros"),
        explode(
            sequence(
                to_time_bucket(micros - tolerance_micros),
                to_time_bucket(micros + tolerance_micros),
            )
        ).alias("slot"),
        "query_text",
        "video_id",
    )
    details = (
        items.filter(~col("is_hit"))
        .withColumnRenamed("response_id", "video_response_id")
        .withColumn("slot", to_time_bucket(micros))
        .drop("query_text")
    )
    hit_is_new = col("hit_arrival_no") == micro_batch_id
    detail_is_new = col("arrival_no") == micro_batch_id
    join_key = ["video_id", "slot"]
    candidates = tiled_join(hits.filter(hit_is_new), details, join_key).unionByName(
        tiled_join(hits.filter(~hit_is_new), details.filter(detail_is_new), join_key)
    )
    matches = candidates.filter(F.abs(micros - col("hit_micros")) <= tolerance_micros)
    return matches.withColumn("arrival_no", lit(micro_batch_id))
