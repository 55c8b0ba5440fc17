"""Data quality checks and audits for API responses, staging and the mart."""

from reelmart.quality.coverage import (
    extraction_funnel,
    selection_settings_sweep,
    watermark_missed_videos,
)
from reelmart.quality.integrity import (
    check_column_rules,
    check_foreign_keys,
    check_loaded_mart,
    check_unique_keys,
)
from reelmart.quality.loads import (
    batch_load_audit,
    daily_run_health,
    lost_staging_rows,
    pairs_ahead_of_details,
    preview_channel_upsert,
    preview_load_rejects,
    profile_staged_videos,
)
from reelmart.quality.service import repeated_detail_fetches, service_error_report

__all__ = [
    "batch_load_audit",
    "check_column_rules",
    "check_foreign_keys",
    "check_loaded_mart",
    "check_unique_keys",
    "daily_run_health",
    "extraction_funnel",
    "lost_staging_rows",
    "pairs_ahead_of_details",
    "preview_channel_upsert",
    "preview_load_rejects",
    "profile_staged_videos",
    "repeated_detail_fetches",
    "selection_settings_sweep",
    "service_error_report",
    "watermark_missed_videos",
]
