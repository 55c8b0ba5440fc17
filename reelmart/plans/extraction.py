"""Extract the three staging tables from the topic list and the landed responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_set,
    size,
    sort_array,
    struct,
)

from reelmart.operators.joins import lookup_join, semi_join, union_by_name
from reelmart.operators.picking import last_per_key
from reelmart.plans.details import get_details_per_run
from reelmart.plans.selection import (
    SAME_RUN,
    get_latest_subscriber_counts,
    get_expected_searches,
    filter_first_page,
    filter_by_min_subscribers,
)
from reelmart.plans.staging import quarantine_responses, write_to_staging
from reelmart.session import materialize, meanwhile, run_concurrently
from reelmart.settings import MIN_SUBSCRIBERS
from reelmart.sources.inputs import Inputs
from reelmart.sources.responses import (
    SEARCH,
    filter_valid_items,
    rejected,
    parse_valid_items,
)
from reelmart.sources.warehouse import Staging, collect_batch_ids


def extract(
    inputs: Inputs,
    staging: Staging,
    min_subscribers: int = MIN_SUBSCRIBERS,
    batches: Sequence[int] | None = None,
) -> None:
    """Stage the given runs (by default all landed runs), using only each run's own responses."""
    search_items, details = run_concurrently(
        inputs.spark,
        lambda: materialize(inputs.checked_items(SEARCH, batches)),
        lambda: get_details_per_run(inputs, batches),
    )
    rejects = union_by_name([rejected(search_items, SEARCH), *details.rejects])
    with meanwhile(
        inputs.spark, lambda: quarantine_responses(staging, rejects, batches)
    ):
        pairs = details.kept_pairs(
            filter_valid_items(search_items), inputs.topics, min_subscribers
        )
        selected = details.for_pairs(pairs)
        write_to_staging(
            staging,
            selected,
            collect_batch_ids(selected.pairs) if batches is None else batches,
        )


def extract_to_staging(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    min_subscribers: int = MIN_SUBSCRIBERS,
    topics_file: str | None = None,
) -> DataFrame:
    """Run the extraction and return every staged pair joined to its staged video and channel.

    A hit is kept if it is on the first page of a listed topic's response and its channel had at
    least ``min_subscribers`` in the same run. Previously staged runs are preserved, and the job is
    idempotent. Details are null if the API never returned a valid response. ``topics_file`` is the
    path to a JSON file whose ``queries`` override the topics table.
    """
    staging = Staging(spark, staging_dir)
    extract(Inputs(spark, data_dir, topics_file), staging, min_subscribers)

    staged = staging.read()
    video_key = ["batch_id", "video_id"]
    video_columns = ["video_title", "viewcount", "channel_id"]
    channel_key = ["batch_id", "channel_id"]
    channel_columns = ["channel_title", "subscriber_count"]
    videos = last_per_key(staged.videos, video_key, ["row_id"], video_columns)
    channels = last_per_key(staged.channels, channel_key, ["row_id"], channel_columns)
    pairs = lookup_join(
        lookup_join(staged.pairs, videos, video_key, "left"),
        channels,
        channel_key,
        "left",
    )
    return pairs.select(
        "batch_id", "query_text", "video_id", *video_columns, *channel_columns
    )


def build_hit_lists(
    inputs: Inputs, min_subscribers: int = MIN_SUBSCRIBERS
) -> DataFrame:
    """Return the selected ``video_ids``, in order, from the latest response per run and listed topic.

    A topic with no selected hits gets an empty list. Each list holds at most one page of results.
    """
    search_key = ["batch_id", "query_text"]
    search_responses = inputs.responses(SEARCH)
    response_key = ["response_id"]
    latest_responses = last_per_key(
        search_responses, search_key, ["fetched_at", *response_key], response_key
    )
    subscriber_counts = get_latest_subscriber_counts(inputs, SAME_RUN)
    hits = semi_join(
        filter_first_page(parse_valid_items(search_responses, SEARCH)),
        latest_responses,
        response_key,
    )
    ordered_ids = sort_array(collect_set(struct("item_no", "video_id")))["video_id"]
    grouped_hits = filter_by_min_subscribers(
        hits, subscriber_counts, SAME_RUN, min_subscribers
    ).groupBy(*search_key)
    return (
        get_expected_searches(inputs)
        .join(grouped_hits.agg(ordered_ids.alias("video_ids")), search_key, "left")
        .select(*search_key, coalesce("video_ids", array()).alias("video_ids"))
    )


def search_hits_by_topic(
    spark: SparkSession, data_dir: str, min_subscribers: int = MIN_SUBSCRIBERS
) -> DataFrame:
    """Return the comma-separated ids and the count of selected hits per run and listed topic.

    This shows what each search contributed: the first page of the run's latest response, in order,
    excluding unknown channels and those below ``min_subscribers``. A topic with no selected hits or
    no response gets an empty list.
    """
    return build_hit_lists(Inputs(spark, data_dir), min_subscribers).select(
        "batch_id",
        "query_text",
        array_join("video_ids", ",").alias("video_ids"),
        size("video_ids").alias("hit_count"),
    )
