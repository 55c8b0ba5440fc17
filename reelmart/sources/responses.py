"""Parse and flatten landed JSON responses from the video API into typed items and rejects.

Response bodies are parsed map-side, so only the much smaller typed rows are ever shuffled.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    from_json,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from reelmart import schemas
from reelmart.functions.expressions import evaluate_once
from reelmart.functions.parsing import parse_count, parse_seconds, parse_time
from reelmart.functions.text import short_description
from reelmart.operators.picking import last_per_key

ITEM_KEY = ("response_id", "item_no")
ITEM_ORDER = ("fetched_at", *ITEM_KEY)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# Randomly generated at import time, so it cannot collide with a key in a response body.
_SENTINEL = f"mark_{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Field:
    """Mapping from an item's JSON field to a column. ``convert`` returns null on malformed input."""

    path: str
    column: str
    convert: Callable[[Column], Column] | None = None
    required: bool = True
    default: str | None = None

    def text(self) -> Column:
        """Return the raw field value, before defaults and conversion."""
        return col(f"item.{self.path}")

    def value(self) -> Column:
        raw_value = (
            self.text()
            if self.default is None
            else coalesce(self.text(), lit(self.default))
        )
        return (self.convert(raw_value) if self.convert else raw_value).alias(
            self.column
        )

    def fault(self) -> Column:
        """Return the field's validation error, or null if valid. Requires the converted column."""
        missing_reason = f"{self.path}: missing" if self.required else None
        reason = when(self.text().isNull(), missing_reason).otherwise(
            f"{self.path}: malformed"
        )
        return when(isnull(self.column), reason)


@dataclass(frozen=True)
class ResponseKind:
    """The landing table, schemas and item fields for one of the three API response types."""

    name: str
    schema: str
    item_schema: str
    fields: tuple[Field, ...]

    @property
    def table(self) -> str:
        return f"{self.name}_responses"

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def id_column(self) -> str:
        return self.fields[0].column

    def field(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]


SEARCH = ResponseKind(
    "search",
    schemas.SEARCH_RESPONSES,
    "id struct<videoId: string>, snippet struct<channelId: string>",
    (Field("id.videoId", "video_id"), Field("snippet.channelId", "channel_id")),
)
VIDEO = ResponseKind(
    "video",
    schemas.DETAIL_RESPONSES,
    """id string,
    snippet struct<title: string, description: string, channelId: string, publishedAt: string,
                   defaultAudioLanguage: string, tags: array<string>>,
    statistics struct<viewCount: string, likeCount: string, commentCount: string>,
    contentDetails struct<duration: string>""",
    (
        Field("id", "video_id"),
        Field("snippet.title", "video_title"),
        Field("snippet.description", "video_description", short_description),
        Field("snippet.defaultAudioLanguage", "default_audio_language", required=False),
        Field("snippet.publishedAt", "published_at", parse_time),
        Field("snippet.channelId", "channel_id"),
        Field("statistics.viewCount", "viewcount", parse_count),
        Field("statistics.likeCount", "likecount", parse_count),
        Field(
            "statistics.commentCount",
            "commentcount",
            parse_count,
            required=False,
            default="0",
        ),
        Field("contentDetails.duration", "video_duration", parse_seconds),
        Field("snippet.tags", "tags", required=False),
    ),
)
CHANNEL = ResponseKind(
    "channel",
    schemas.DETAIL_RESPONSES,
    """id string,
    snippet struct<title: string, description: string, publishedAt: string>,
    statistics struct<subscriberCount: string, videoCount: string>""",
    (
        Field("id", "channel_id"),
        Field("snippet.title", "channel_title"),
        Field("snippet.description", "channel_description"),
        Field("statistics.subscriberCount", "subscriber_count", parse_count),
        Field("statistics.videoCount", "video_count", parse_count),
        Field("snippet.publishedAt", "published_at", parse_time),
    ),
)
DETAIL_KINDS = (VIDEO, CHANNEL)
RESPONSE_KINDS = (SEARCH, *DETAIL_KINDS)


def parse_body_items(item_type: str = "string") -> Column:
    """Parse the ``items`` array of ``body``, by default as JSON strings.

    Returns an empty array if there are no items, and null if the body is unparseable. A body must
    be exactly one JSON object whose ``items`` is absent, null or an array. Spark ignores anything
    after the first JSON value, so trailing content is detected by wrapping the body in an envelope
    in which a sentinel must immediately follow it.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), "body", lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<items: array<{item_type}>, {_SENTINEL}: boolean>>, damaged string"

    def extract_items(parsed: Column) -> Column:
        body = get(parsed[_SENTINEL], 0)
        next_element = get(parsed[_SENTINEL], 1)
        is_parseable = (
            next_element[_SENTINEL] & parsed["damaged"].isNull() & body.isNotNull()
        )
        return when(is_parseable, coalesce(body["items"], array()))

    return transform(
        array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)), extract_items
    )[0]


def parse_body_error() -> Column:
    """Return the error ``code`` and ``message`` in ``body``, or null if absent or unparseable."""
    schema = "error struct<code: string, message: string>"
    # Check for the key first to avoid parsing successful responses.
    has_error = col("body").contains('"error"') & parse_body_items().isNotNull()
    return when(has_error, from_json("body", schema, _STRICT_JSON_OPTIONS)["error"])


def explode_raw_items(responses_df: DataFrame, kind: ResponseKind) -> DataFrame:
    """Explode responses to one row per item, with a 1-based ``item_no`` and a raw ``item`` struct.

    An unparseable body produces one row with ``item_no`` 0. A body that does not match the schema
    as a whole is reparsed item by item, so one malformed item does not invalidate the others.
    """

    def parse_item(item_json: Column, index: Column) -> Column:
        # A string containing JSON looks like an object here, so check the body for actual fields.
        top_level_keys = sorted({field.path.partition(".")[0] for field in kind.fields})
        json_paths = (
            format_string(f"$.items[%d].{key}", index) for key in top_level_keys
        )
        first_value = coalesce(
            *(call_function("get_json_object", "body", path) for path in json_paths)
        )
        return when(
            first_value.isNotNull(),
            from_json(item_json, kind.item_schema, _STRICT_JSON_OPTIONS),
        )

    fallback_items = transform(parse_body_items(), parse_item)
    parsed_df = responses_df.withColumn(
        "items",
        evaluate_once(
            coalesce(parse_body_items(f"struct<{kind.item_schema}>"), fallback_items)
        ),
    )
    items_df = parsed_df.select(
        *responses_df.columns,
        isnull("items").alias("unreadable"),
        posexplode(coalesce("items", array(lit(None)))).alias("index", "item"),
    )
    item_no = when(col("unreadable"), 0).otherwise(col("index") + 1)
    return items_df.select(*responses_df.columns, item_no.alias("item_no"), "item")


def checked_items(responses_df: DataFrame, kind: ResponseKind) -> DataFrame:
    """Parse and validate responses, returning one typed row per item or unparseable body.

    ``faults`` holds comma-separated validation errors and is empty for valid items. Invalid rows
    keep their raw payload in ``record``.
    """
    values, errors, raw_record = _build_validation_exprs(
        kind, responses_df.sparkSession.sparkContext
    )
    typed_df = (
        explode_raw_items(responses_df, kind)
        .select("*", values)
        .withColumn("faults", errors)
    )
    return typed_df.withColumn("record", raw_record).drop("body", "item")


def filter_valid_items(checked: DataFrame) -> DataFrame:
    """Return the items that passed validation."""
    return checked.filter(col("faults") == "").drop("faults", "record")


def rejected(checked: DataFrame, kind: ResponseKind) -> DataFrame:
    """Return reject records for unparseable bodies and invalid items, including redeliveries."""
    reasons = sort_array(split("faults", ","))
    return checked.filter(col("faults") != "").select(
        lit(kind.name).alias("source"),
        *ITEM_KEY,
        "batch_id",
        transform(reasons, lambda reason: substring_index(reason, ":", 1)).alias(
            "bad_fields"
        ),
        reasons.alias("reasons"),
        "record",
    )


def parse_valid_items(responses_df: DataFrame, kind: ResponseKind) -> DataFrame:
    """Parse responses into typed, valid items, including redeliveries."""
    return filter_valid_items(checked_items(responses_df, kind))


def deduplicate_items(items_df: DataFrame) -> DataFrame:
    """Drop duplicates caused by redelivery. ``items_df`` must still have its item key columns."""
    return items_df.distinct()


def get_latest_items(
    items_df: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the most recently fetched item for each key."""
    return last_per_key(items_df, key, ITEM_ORDER, columns)


@lru_cache(maxsize=len(RESPONSE_KINDS))
def _build_validation_exprs(
    kind: ResponseKind, context: SparkContext
) -> tuple[Column, Column, Column]:
    """Build the ``checked_items`` expressions. This is slow, so they are cached per ``context``."""
    values = struct(*(field.value() for field in kind.fields))
    is_unparseable = col("item_no") == 0
    field_errors = concat_ws(",", *(field.fault() for field in kind.fields))
    errors = when(is_unparseable, "body: unreadable").otherwise(field_errors)
    item_json = expr("get_json_object(body, concat('$.items[', item_no - 1, ']'))")
    raw_record = when(is_unparseable, col("body")).when(col("faults") != "", item_json)
    return inline(array(values)), evaluate_once(errors), raw_record
