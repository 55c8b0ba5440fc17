"""Collection parameters for pipeline runs and column length limits for the mart."""

from datetime import datetime, timezone

# Parameters sent with every search request to the video API.
SEARCH_KIND = "video"
SEARCH_EVENT_TYPE = "completed"
SEARCH_ORDER = "relevance"
SEARCH_LANGUAGE = "en"
PAGE_SIZE = 5
# Maximum number of IDs per detail request.
IDS_PER_REQUEST = 50

# A search hit is kept if its channel has at least this many subscribers.
MIN_SUBSCRIBERS = 1000

# Maximum lengths of stored text, in code points.
DESCRIPTION_LENGTH = 250
ID_LENGTH = 255
TITLE_LENGTH = 255
LANGUAGE_LENGTH = 10

# Fixed defaults keep job results reproducible when the caller does not pass a time.
# The CLI passes the current time instead.
DEFAULT_RUN_START = datetime(2024, 3, 10, 12, tzinfo=timezone.utc)
DEFAULT_LOAD_DATE = DEFAULT_RUN_START.date()
