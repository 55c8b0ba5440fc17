"""Ingest one kind of response into staging without applying the selection filters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from reelmart.functions.text import flatten_tags
from reelmart.operators.joins import lookup_join, union_by_name
from reelmart.plans.staging import bootstrap_staging, quarantine_responses, stage_items
from reelmart.session import materialize, run_concurrently
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import (
    CHANNEL,
    ITEM_KEY,
    ITEM_ORDER,
    RESPONSE_KINDS,
    SEARCH,
    VIDEO,
    ResponseKind,
    filter_valid_items,
    deduplicate_items,
    rejected,
)
from reelmart.sources.table import Table
from reelmart.sources.warehouse import Staging, collect_batch_ids


def ingest_responses(
    inputs: Inputs, kind: ResponseKind, staging: Staging, table: Table
) -> DataFrame:
    """Append every valid item to ``table``, quarantine the rest, and return the table.

    Row ids are assigned in fetch order, so the latest staged row comes from the latest response.
    """
    bootstrap_staging(staging)
    checked_items = materialize(inputs.checked_items(kind))
    valid_items = deduplicate_items(filter_valid_items(checked_items))
    run_concurrently(
        inputs.spark,
        lambda: stage_items(
            table, valid_items, collect_batch_ids(checked_items), ITEM_ORDER
        ),
        partial(quarantine_responses, staging, rejected(checked_items, kind)),
    )
    return table.read()


def ingest_search_responses(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Stage every valid search hit with its rank, and flag whether its topic is listed.

    All positions are kept so that other page sizes can be analyzed later. ``item_no`` also counts
    invalid items, and redelivered responses are deduplicated.
    """
    inputs = Inputs(spark, data_dir)
    staging = Staging(spark, staging_dir)
    hits = ingest_responses(inputs, SEARCH, staging, staging.hits)
    flagged_hits = lookup_join(
        hits, inputs.topics.withColumn("listed", lit(True)), ["query_text"], "left"
    )
    is_listed = col("listed").isNotNull().alias("listed")
    return flagged_hits.select(
        *ITEM_KEY, "batch_id", "query_text", *SEARCH.columns, is_listed
    )


def ingest_video_responses(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Stage every valid video item as a typed row.

    Descriptions are truncated to the stored length, durations are converted to seconds and a
    missing comment count defaults to 0. Staging stores tags as an array; the result has their count
    and a concatenated string instead.
    """
    staging = Staging(spark, staging_dir)
    videos = ingest_responses(Inputs(spark, data_dir), VIDEO, staging, staging.videos)
    return videos.select(
        *ITEM_KEY, "batch_id", *VIDEO.columns, *flatten_tags("tags")
    ).drop("tags")


def ingest_channel_responses(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Stage every valid channel item as a typed row, regardless of subscriber count.

    Fetching a channel again adds another row, but redelivered responses are deduplicated.
    """
    staging = Staging(spark, staging_dir)
    channels = ingest_responses(
        Inputs(spark, data_dir), CHANNEL, staging, staging.channels
    )
    return channels.select(*ITEM_KEY, "batch_id", *CHANNEL.columns)


def quarantine_rejects(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid response body and item, and return each with its invalid fields.

    The stored rows also include the rejection reasons and the raw record. An unparseable body has
    ``item_no`` 0; a parseable body with no items is not rejected.
    """
    inputs = Inputs(spark, data_dir)
    staging = Staging(spark, staging_dir)
    rejects = union_by_name(
        rejected(inputs.checked_items(kind), kind) for kind in RESPONSE_KINDS
    )
    quarantine_responses(staging, rejects)
    bad_fields = array_join("bad_fields", ",").alias("bad_fields")
    return staging.rejects.read().select("source", *ITEM_KEY, "batch_id", bad_fields)
