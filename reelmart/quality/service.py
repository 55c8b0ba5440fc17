"""Reports on video API errors and daily quota spent on redundant requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from reelmart.functions.expressions import evaluate_once
from reelmart.operators.joins import union_by_name
from reelmart.schemas import CHANNEL_COUNT_COLUMNS, VIDEO_COUNT_COLUMNS
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import (
    CHANNEL,
    ITEM_KEY,
    RESPONSE_KINDS,
    VIDEO,
    parse_body_error,
    deduplicate_items,
)


def service_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API error responses by run, source and error, with first and last timestamps.

    Error responses parse successfully but have no items, so they are neither staged nor
    quarantined.
    """
    inputs = Inputs(spark, data_dir)
    responses = union_by_name(
        inputs.responses(kind).select(
            lit(kind.name).alias("source"),
            "response_id",
            "batch_id",
            "fetched_at",
            evaluate_once(parse_body_error()).alias("error"),
        )
        for kind in RESPONSE_KINDS
    )
    error_columns = [
        col("error")[field].alias(f"error_{field}") for field in ("code", "message")
    ]
    return (
        deduplicate_items(responses.dropna(subset="error"))
        .groupBy("source", "batch_id", *error_columns)
        .agg(
            count("*").alias("responses"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )


def repeated_detail_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeated fetches of the same id within a run, by run and source.

    ``changed_ids`` counts ids whose metrics changed during the run; all others needed only one
    request.
    """
    inputs = Inputs(spark, data_dir)
    items = union_by_name(
        inputs.items(kind).select(
            lit(kind.name).alias("source"),
            "batch_id",
            *ITEM_KEY,
            col(kind.id_column).alias("id"),
            array(*count_columns).alias("counts"),
        )
        for kind, count_columns in (
            (VIDEO, VIDEO_COUNT_COLUMNS),
            (CHANNEL, CHANNEL_COUNT_COLUMNS),
        )
    )
    return (
        deduplicate_items(items)
        .groupBy("source", "batch_id", "id")
        .agg(
            count("*").alias("fetches"),
            (F.min("counts") != F.max("counts")).alias("changed"),
        )
        .groupBy("source", "batch_id")
        .agg(
            count("*").alias("distinct_ids"),
            F.sum(col("fetches") - 1).alias("repeated_answers"),
            F.max("fetches").alias("most_answers"),
            count_if("changed").alias("changed_ids"),
        )
    )
