"""Individual steps of the daily pipeline, exposed to inspect their output on a given dataset."""

from reelmart.steps.loading import (
    anti_join_absent,
    anti_join_null_safe,
    assign_surrogate_keys,
    date_parts,
    distinct_members,
    existing_channels,
    lookup_channel_date_key,
    lookup_language_key,
    lookup_query_key,
    lookup_video_date_key,
    new_channels,
    persist_mart,
    replace_by_key,
    stamp_load_date,
    update_from_join,
)
from reelmart.steps.reading import (
    cast_counters,
    default_optional_fields,
    parse_duration,
    parse_published_at,
    scan_channel_responses,
    scan_search_responses,
    scan_topics,
    scan_video_responses,
    tags_array,
    truncate_description,
)
from reelmart.steps.searching import (
    append_staging,
    distinct_channel_ids,
    distinct_video_ids,
    explode_query_videos,
    filter_min_subscribers,
    filter_published_after,
    filter_search_scope,
    format_watermark,
    group_hits_by_query,
    last_run_watermark,
    lookup_channel_details,
    lookup_video_details,
    top_k_per_query,
)

__all__ = [
    "anti_join_absent",
    "anti_join_null_safe",
    "append_staging",
    "assign_surrogate_keys",
    "cast_counters",
    "date_parts",
    "default_optional_fields",
    "distinct_channel_ids",
    "distinct_members",
    "distinct_video_ids",
    "existing_channels",
    "explode_query_videos",
    "filter_min_subscribers",
    "filter_published_after",
    "filter_search_scope",
    "format_watermark",
    "group_hits_by_query",
    "last_run_watermark",
    "lookup_channel_date_key",
    "lookup_channel_details",
    "lookup_language_key",
    "lookup_query_key",
    "lookup_video_date_key",
    "lookup_video_details",
    "new_channels",
    "parse_duration",
    "parse_published_at",
    "persist_mart",
    "replace_by_key",
    "scan_channel_responses",
    "scan_search_responses",
    "scan_topics",
    "scan_video_responses",
    "stamp_load_date",
    "tags_array",
    "top_k_per_query",
    "truncate_description",
    "update_from_join",
]
