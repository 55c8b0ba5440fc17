"""Change history across runs, reconstructed from staging."""

from reelmart.history.channels import (
    channel_cohort_retention,
    channel_daily_subscribers,
    channel_title_history,
    subscribers_at_publication,
)
from reelmart.history.topics import hit_streaks, topic_result_churn
from reelmart.history.videos import (
    load_fact_video_run,
    trending_videos_per_topic,
    video_edit_log,
    video_view_growth,
)

__all__ = [
    "channel_cohort_retention",
    "channel_daily_subscribers",
    "channel_title_history",
    "hit_streaks",
    "load_fact_video_run",
    "subscribers_at_publication",
    "topic_result_churn",
    "trending_videos_per_topic",
    "video_edit_log",
    "video_view_growth",
]
