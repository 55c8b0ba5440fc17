"""Steps that read the topic list and API responses and parse their fields."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    count_distinct,
    inline,
    length,
    lit,
    posexplode,
    struct,
)

from reelmart.functions.parsing import parse_count, parse_seconds, parse_time
from reelmart.operators.joins import union_by_name
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import (
    CHANNEL,
    ITEM_KEY,
    SEARCH,
    VIDEO,
    Field,
    ResponseKind,
    deduplicate_items,
    explode_raw_items,
)


def scan_topics(
    spark: SparkSession, data_dir: str, topics_file: str | None = None
) -> DataFrame:
    """Return each listed topic with the number of runs that searched for it."""
    inputs = Inputs(spark, data_dir, topics_file)
    searches_by_topic = inputs.responses(SEARCH).groupBy("query_text")
    run_counts = searches_by_topic.agg(
        count_distinct("batch_id").alias("runs_searched")
    )
    return inputs.topics.join(run_counts, "query_text", "left").fillna(0)


def scan_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all search items, including invalid ones, with their fields as raw strings."""
    return _read_raw_fields(Inputs(spark, data_dir), SEARCH)


def scan_video_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all video items, including invalid ones, with their fields as raw strings."""
    items = _read_raw_fields(Inputs(spark, data_dir), VIDEO)
    return items.withColumn("tags", array_join("tags", "|"))


def scan_channel_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all channel items, including invalid ones, with their fields as raw strings."""
    return _read_raw_fields(Inputs(spark, data_dir), CHANNEL)


def default_optional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to missing optional video fields: 0 comments, null language, no tags."""
    comments = VIDEO.field("commentcount")
    language = VIDEO.field("default_audio_language")
    return _read_items(
        Inputs(spark, data_dir),
        VIDEO,
        comments.text().isNull().alias("comments_defaulted"),
        comments.value(),
        language.value(),
        array_size(VIDEO.field("tags").value()).alias("tag_count"),
    )


def truncate_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video item's description truncated for staging, with its original length."""
    field = VIDEO.field("video_description")
    raw_length = length(field.text()).alias("sent_length")
    return _read_items(Inputs(spark, data_dir), VIDEO, field.value(), raw_length)


def cast_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video and channel count as a raw string and an integer (null if malformed)."""
    return _get_field_conversions(Inputs(spark, data_dir), parse_count)


def parse_published_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication time as a raw string and a timestamp (null if malformed)."""
    return _get_field_conversions(Inputs(spark, data_dir), parse_time)


def parse_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video duration as a raw string and in seconds (null if malformed)."""
    return _get_field_conversions(Inputs(spark, data_dir), parse_seconds)


def tags_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each video item's tags with 1-based positions, preserving order and duplicates."""
    items = _read_items(Inputs(spark, data_dir), VIDEO, VIDEO.field("tags").value())
    tags = items.select(*ITEM_KEY, posexplode("tags").alias("index", "tag"))
    return tags.select(*ITEM_KEY, (col("index") + 1).alias("tag_no"), "tag")


def _read_items(inputs: Inputs, kind: ResponseKind, *columns: Column) -> DataFrame:
    items = explode_raw_items(inputs.responses(kind), kind).filter(col("item_no") > 0)
    return deduplicate_items(items.select(*ITEM_KEY, *columns))


def _read_raw_fields(inputs: Inputs, kind: ResponseKind) -> DataFrame:
    return _read_items(
        inputs, kind, *(field.text().alias(field.column) for field in kind.fields)
    )


def _get_field_conversions(
    inputs: Inputs, converter: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per detail item and non-null raw field parsed by ``converter``."""

    def build_conversion_struct(field: Field) -> Column:
        path = lit(field.path).alias("field_path")
        text = field.text()
        return struct(
            path, text.alias("sent_text"), converter(text).alias("typed_value")
        )

    def read_conversions(kind: ResponseKind, fields: list[Field]) -> DataFrame:
        items = _read_items(
            inputs, kind, array(*map(build_conversion_struct, fields)).alias("fields")
        )
        return items.select(lit(kind.name).alias("source"), *ITEM_KEY, inline("fields"))

    fields_by_kind = {
        kind: [f for f in kind.fields if f.convert is converter]
        for kind in (VIDEO, CHANNEL)
    }
    conversions = union_by_name(
        read_conversions(kind, fields)
        for kind, fields in fields_by_kind.items()
        if fields
    )
    return conversions.filter(col("sent_text").isNotNull())
