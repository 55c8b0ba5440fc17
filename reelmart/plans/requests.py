"""Plan the next run's requests to the video API and preview its search results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from reelmart import settings
from reelmart.functions.times import days_between, request_time
from reelmart.operators.joins import union_by_name
from reelmart.operators.ordering import with_row_number
from reelmart.plans.selection import (
    get_expected_searches,
    get_latest_run_start,
    get_listed_topic_hits,
    search_new_videos,
)
from reelmart.session import materialize
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import (
    CHANNEL,
    DETAIL_KINDS,
    SEARCH,
    VIDEO,
    ResponseKind,
    parse_body_error,
    parse_body_items,
    deduplicate_items,
)


def plan_search_requests(
    spark: SparkSession, data_dir: str, topics_file: str | None = None
) -> DataFrame:
    """Build one search request per topic, limited to videos published since the last logged run.

    Topics come from the JSON settings file ``topics_file`` if given, else from the topics table.
    """
    inputs = Inputs(spark, data_dir, topics_file)
    watermark = (
        get_latest_run_start(inputs.run_log).select(request_time("start_date")).scalar()
    )
    return inputs.topics.select(
        "query_text",
        watermark.alias("published_after"),
        lit(settings.SEARCH_KIND).alias("kind"),
        lit(settings.SEARCH_EVENT_TYPE).alias("event_type"),
        lit(settings.SEARCH_ORDER).alias("order_by"),
        lit(settings.SEARCH_LANGUAGE).alias("relevance_language"),
        lit(settings.PAGE_SIZE).alias("max_results"),
    )


def select_top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed topic's five most relevant completed videos published since the last run.

    This is the first page that the next run's searches would get from the index. Videos are ranked
    by their highest score, with null scores last and ties broken by id.
    """
    inputs = Inputs(spark, data_dir)
    hits = search_new_videos(inputs.search_candidates, inputs.topics, inputs.run_log)
    return hits.select("query_text", "video_id", "hit_rank", "relevance")


def plan_retry_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed topics with no usable response in a landed run, and the last failure reason.

    Once the watermark advances, later runs cannot find the videos that these searches missed.
    A response with no results is usable. ``failure`` is unanswered, unreadable or error.
    """
    inputs = Inputs(spark, data_dir)
    search_key = ["batch_id", "query_text"]
    failure_reason = when(parse_body_items().isNull(), "unreadable").when(
        parse_body_error().isNotNull(), "error"
    )
    attempts = (
        inputs.responses(SEARCH)
        .withColumn("failure", failure_reason)
        .drop("body")
        .distinct()
    )
    outcomes = attempts.groupBy(*search_key).agg(
        count("*").alias("attempts"),
        bool_or(isnull("failure")).alias("usable"),
        max_by("failure", struct("fetched_at", "response_id")).alias("failure"),
    )
    searches = get_expected_searches(inputs).join(outcomes, search_key, "left")
    searches = searches.fillna(
        {"attempts": 0, "usable": False, "failure": "unanswered"}
    )
    return searches.filter(~col("usable")).drop("usable")


def plan_detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos and channels whose details each run needs, and whether they were received.

    Every first-page hit of a listed topic needs both video and channel details; ids are
    deduplicated per run. ``answered`` is true only if the same run has a valid item for the id.
    """
    inputs = Inputs(spark, data_dir)
    hits = deduplicate_items(get_listed_topic_hits(inputs.items(SEARCH), inputs.topics))
    exploded_entities = inline(
        array(*(struct(*_entity_columns(kind)) for kind in DETAIL_KINDS))
    )
    required_details = hits.select(
        "batch_id", exploded_entities, lit(False).alias("is_answer")
    )
    received_details = [
        inputs.items(kind).select(
            "batch_id", *_entity_columns(kind), lit(True).alias("is_answer")
        )
        for kind in DETAIL_KINDS
    ]
    return (
        union_by_name([required_details, *received_details])
        .groupBy("batch_id", "entity", "entity_id")
        .agg(
            count_if(~col("is_answer")).alias("hit_count"),
            bool_or("is_answer").alias("answered"),
        )
        .filter(col("hit_count") > 0)
    )


def pack_detail_requests(
    spark: SparkSession, data_dir: str, ids_per_request: int = settings.IDS_PER_REQUEST
) -> DataFrame:
    """Batch each run's videos and channels that lack details into as few requests as possible."""
    missing_details = plan_detail_requests(spark, data_dir).filter(~col("answered"))
    return _batch_into_requests(
        missing_details, ["batch_id", "entity"], ["entity_id"], ids_per_request
    )


def plan_refresh_requests(
    spark: SparkSession,
    data_dir: str,
    max_age_days: float = 7,
    ids_per_request: int = settings.IDS_PER_REQUEST,
) -> DataFrame:
    """Build requests for the videos and channels no logged run has seen recently, oldest first.

    Counts are otherwise only refreshed while a search keeps returning the video. Age is measured
    relative to the latest logged run.
    """
    inputs = Inputs(spark, data_dir)
    staged_by_kind = {VIDEO: inputs.staged_videos, CHANNEL: inputs.staged_channels}
    observations = union_by_name(
        df.select("batch_id", *_entity_columns(kind))
        for kind, df in staged_by_kind.items()
    )
    entities = inputs.in_logged_runs(observations).groupBy("entity", "entity_id")
    entities = entities.agg(F.max("start_date").alias("last_seen_at"))
    age_days = days_between(
        "last_seen_at", get_latest_run_start(inputs.run_log).scalar()
    )
    stale_entities = entities.filter(age_days >= max_age_days)
    return _batch_into_requests(
        stale_entities, ["entity"], ["last_seen_at", "entity_id"], ids_per_request
    )


def _entity_columns(kind: ResponseKind) -> list[Column]:
    return [lit(kind.name).alias("entity"), col(kind.id_column).alias("entity_id")]


def _batch_into_requests(
    ids: DataFrame, group_by: Sequence[str], order: Sequence[str], max_ids: int
) -> DataFrame:
    """Split each group's ids, sorted by ``order``, into numbered requests of up to ``max_ids``."""
    numbered = with_row_number(
        materialize(ids.select(*group_by, *order)), group_by, order
    )
    ordered_ids = sort_array(collect_list(struct("position", "entity_id")))["entity_id"]
    return numbered.groupBy(
        *group_by, ceil(col("position") / max_ids).alias("request_no")
    ).agg(
        count("*").alias("id_count"), array_join(ordered_ids, ",").alias("entity_ids")
    )
