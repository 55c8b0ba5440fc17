"""Batch jobs: extraction into staging, the mart load, the daily run and maintenance."""

from reelmart.plans.daily import catch_up_missed_runs, incremental_batch_load
from reelmart.plans.erasure import erase_channels
from reelmart.plans.export import export_reporting_table
from reelmart.plans.extraction import extract_to_staging, search_hits_by_topic
from reelmart.plans.ingest import (
    ingest_channel_responses,
    ingest_search_responses,
    ingest_video_responses,
    quarantine_rejects,
)
from reelmart.plans.maintenance import (
    compact_staged_videos,
    purge_retired_topics,
    repair_duplicate_dates,
)
from reelmart.plans.mart import refresh_mart, resume_stopped_load
from reelmart.plans.requests import (
    pack_detail_requests,
    plan_detail_requests,
    plan_refresh_requests,
    plan_retry_searches,
    plan_search_requests,
    select_top_candidates,
)
from reelmart.plans.retry import retry_quarantined_rows
from reelmart.plans.rollback import roll_back_run
from reelmart.plans.single_tables import (
    load_dim_channel,
    load_dim_date,
    load_dim_language,
    load_dim_query,
    load_dim_video,
    load_fact_channel_stat,
    load_fact_video_stat,
    load_video_query_bridge,
    replace_channel_stats,
)

__all__ = [
    "catch_up_missed_runs",
    "compact_staged_videos",
    "erase_channels",
    "export_reporting_table",
    "extract_to_staging",
    "incremental_batch_load",
    "ingest_channel_responses",
    "ingest_search_responses",
    "ingest_video_responses",
    "load_dim_channel",
    "load_dim_date",
    "load_dim_language",
    "load_dim_query",
    "load_dim_video",
    "load_fact_channel_stat",
    "load_fact_video_stat",
    "load_video_query_bridge",
    "pack_detail_requests",
    "plan_detail_requests",
    "plan_refresh_requests",
    "plan_retry_searches",
    "plan_search_requests",
    "purge_retired_topics",
    "quarantine_rejects",
    "refresh_mart",
    "repair_duplicate_dates",
    "replace_channel_stats",
    "resume_stopped_load",
    "retry_quarantined_rows",
    "roll_back_run",
    "search_hits_by_topic",
    "select_top_candidates",
]
