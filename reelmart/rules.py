"""Not-null and length constraints that staged rows must satisfy to load into each mart table."""

from reelmart.operators.constraints import MaxLength, NotNull
from reelmart.settings import ID_LENGTH, LANGUAGE_LENGTH, TITLE_LENGTH

CHANNEL_RULES = (
    MaxLength("channel_id", ID_LENGTH),
    MaxLength("channel_title", TITLE_LENGTH),
)
LANGUAGE_RULES = (MaxLength("default_audio_language", LANGUAGE_LENGTH),)
VIDEO_RULES = (
    MaxLength("video_id", ID_LENGTH),
    NotNull("video_title"),
    MaxLength("video_title", TITLE_LENGTH),
    NotNull("video_duration"),
)
VIDEO_FACT_RULES = (NotNull("published_at"), NotNull("viewcount"), NotNull("likecount"))
CHANNEL_FACT_RULES = (NotNull("published_at"),)
