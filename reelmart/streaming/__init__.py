"""Structured Streaming jobs over the landed responses.

Each job processes all available input and then stops. Rerunning with the same output folder resumes
from the checkpoint. Late rows are never dropped unless a lateness limit is specified.
"""

from reelmart.streaming.channels import (
    stream_channel_upsert,
    stream_subscriber_crossings,
)
from reelmart.streaming.mart import incremental_stream_load
from reelmart.streaming.matches import stream_match_hits_to_details
from reelmart.streaming.monitors import (
    stream_new_video_alerts,
    stream_response_health,
    stream_video_stats,
)

__all__ = [
    "incremental_stream_load",
    "stream_channel_upsert",
    "stream_match_hits_to_details",
    "stream_new_video_alerts",
    "stream_response_health",
    "stream_subscriber_crossings",
    "stream_video_stats",
]
