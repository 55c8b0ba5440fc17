"""Models trained on the collected video and channel data."""

from reelmart.models.language import predict_missing_language
from reelmart.models.recommendations import recommend_topics_to_channels
from reelmart.models.regression import (
    expected_views_model,
    forecast_channel_subscribers,
)
from reelmart.models.segments import segment_channels
from reelmart.models.themes import discover_video_themes

__all__ = [
    "discover_video_themes",
    "expected_views_model",
    "forecast_channel_subscribers",
    "predict_missing_language",
    "recommend_topics_to_channels",
    "segment_channels",
]
