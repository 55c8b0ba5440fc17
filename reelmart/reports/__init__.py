"""Reports on the collected videos, their topics, channels and tags."""

from reelmart.reports.calendar import (
    language_calendar_rollup,
    monthly_publication_report,
    publishing_slot_performance,
)
from reelmart.reports.channels import (
    breakout_videos,
    channel_leaderboard,
    channel_upload_cadence,
)
from reelmart.reports.estimates import (
    approx_frequent_tags,
    approx_topic_reach,
    approx_view_quantiles,
)
from reelmart.reports.searches import (
    topic_discovery_lag,
    topic_search_yield,
    topic_spelling_variants,
)
from reelmart.reports.star import topic_year_summary
from reelmart.reports.tags import (
    suggest_topics_from_tags,
    tag_cooccurrence,
    tag_monthly_trends,
)
from reelmart.reports.topics import (
    duration_band_engagement,
    top_videos_per_topic,
    topic_channel_concentration,
    topic_performance,
)

__all__ = [
    "approx_frequent_tags",
    "approx_topic_reach",
    "approx_view_quantiles",
    "breakout_videos",
    "channel_leaderboard",
    "channel_upload_cadence",
    "duration_band_engagement",
    "language_calendar_rollup",
    "monthly_publication_report",
    "publishing_slot_performance",
    "suggest_topics_from_tags",
    "tag_cooccurrence",
    "tag_monthly_trends",
    "top_videos_per_topic",
    "topic_channel_concentration",
    "topic_discovery_lag",
    "topic_performance",
    "topic_search_yield",
    "topic_spelling_variants",
    "topic_year_summary",
]
