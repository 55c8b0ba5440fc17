"""Explicit schemas for the inputs, staging tables and mart. Schema inference is never used."""

TOPICS = "query_text string"
RUN_LOG = "batch_id bigint, start_date timestamp"
SEARCH_CANDIDATES = """
    query_text string, video_id string, channel_id string, published_at timestamp,
    kind string, event_type string, relevance double, indexed_at timestamp"""

# One row per delivery of an API response. Rows with the same response_id are duplicates.
SEARCH_RESPONSES = """
    response_id bigint, batch_id bigint, fetched_at timestamp, query_text string, body string"""
DETAIL_RESPONSES = (
    "response_id bigint, batch_id bigint, fetched_at timestamp, body string"
)

# Staging: the records extracted by each run. Durations are in seconds. response_id and item_no
# identify a row's source item; tables staged by other tools may lack them.
_VIDEO_FIELDS = """
    video_id string, video_title string, video_description string, default_audio_language string,
    published_at timestamp, channel_id string, viewcount bigint, likecount bigint,
    commentcount bigint, video_duration bigint, tags array<string>"""
_CHANNEL_FIELDS = """
    channel_id string, channel_title string, channel_description string, subscriber_count bigint,
    video_count bigint, published_at timestamp"""
STAGED_VIDEOS = (
    f"row_id bigint, batch_id bigint, {_VIDEO_FIELDS}, response_id bigint, item_no int"
)
STAGED_CHANNELS = f"row_id bigint, batch_id bigint, {_CHANNEL_FIELDS}, response_id bigint, item_no int"
STAGED_PAIRS = "query_text string, video_id string, batch_id bigint"
STAGED_HITS = """
    row_id bigint, batch_id bigint, query_text string, video_id string, channel_id string,
    response_id bigint, item_no int"""
# Parsed details, deduplicated to the latest valid item per id.
_ITEM_METADATA_FIELDS = "fetched_at timestamp, response_id bigint, item_no int"
PARSED_VIDEOS = f"{_VIDEO_FIELDS}, batch_id bigint, {_ITEM_METADATA_FIELDS}"
PARSED_CHANNELS = f"{_CHANNEL_FIELDS}, batch_id bigint, {_ITEM_METADATA_FIELDS}"
# Streamed search hits that cannot be fully loaded yet, and the response each is waiting for.
PENDING_HITS = """
    batch_id bigint, query_text string, video_id string, channel_id string, awaits string"""
# Sort order that defines a key's first and latest row. Late-arriving rows still sort by their run.
STAGING_ORDER = ("batch_id", "row_id")

# Column groups propagated from the responses to the mart.
LANGUAGE_COLUMN = "default_audio_language"
VIDEO_COUNT_COLUMNS = ("viewcount", "likecount", "commentcount")
CHANNEL_TEXT_COLUMNS = ("channel_title", "channel_description")
CHANNEL_COUNT_COLUMNS = ("subscriber_count", "video_count")

# Star schema. In both fact tables, date_id is the publication date and created_at is the load date.
DIM_CHANNEL = "channel_id string, channel_title string, channel_description string"
PRIOR_DATES = "date_id bigint, full_date date, year_num int, month_num int, day_num int"
# origin is the source that first supplied the date; it is null for dates migrated from a prior mart.
DIM_DATE = f"{PRIOR_DATES}, origin string"
DIM_LANGUAGE = "lang_id bigint, default_audio_language string"
DIM_QUERY = "query_id bigint, query_text string"
DIM_VIDEO = """
    video_id string, video_title string, video_description string, lang_id bigint,
    video_duration bigint, tags array<string>"""
# batch_id identifies the run that supplied a row; it is null for rows migrated from a prior mart.
DIM_VIDEO_QUERY = "video_id string, query_id bigint, batch_id bigint"
FACT_VIDEO_STAT = """
    video_id string, channel_id string, date_id bigint, viewcount bigint, likecount bigint,
    commentcount bigint, created_at date, batch_id bigint"""
FACT_CHANNEL_STAT = """
    channel_id string, date_id bigint, subscriber_count bigint, video_count bigint,
    created_at date"""

# A prior mart's videos without surrogate keys, and the pairs and facts that it rejected.
STORED_VIDEOS = """
    video_id string, video_title string, video_description string, default_audio_language string,
    video_duration bigint, tags array<string>, query_texts array<string>"""
QUARANTINED_ROWS = """
    row_id bigint, video_id string, query_text string, channel_id string, published_at timestamp,
    viewcount bigint, likecount bigint, commentcount bigint"""

# Denormalized table for reporting tools: one row per video.
REPORTING_VIDEOS = """
    video_id string, video_title string, video_duration bigint, default_audio_language string,
    published_date date, channel_id string, channel_title string, subscriber_count bigint,
    viewcount bigint, likecount bigint, commentcount bigint, topic_count bigint,
    topics_text string"""

# History tables alongside the star schema. SCD Type 2 versions span [from_batch_id, to_batch_id).
DIM_CHANNEL_VERSION = """
    channel_id string, version_no int, channel_title string, channel_description string,
    from_batch_id bigint, to_batch_id bigint"""
FACT_CHANNEL_DAY = (
    "channel_id string, snapshot_date date, subscriber_count bigint, days_stale int"
)
FACT_VIDEO_RUN = """
    video_id string, batch_id bigint, seen_at timestamp, channel_id string, viewcount bigint,
    likecount bigint, commentcount bigint"""

# Quarantine tables. record is the rejected body, item or row serialized as a string.
REJECTED_RESPONSES = """
    source string, response_id bigint, item_no int, batch_id bigint, bad_fields array<string>,
    reasons array<string>, record string"""
REJECTED_ROWS = """
    target_table string, batch_id bigint, reasons array<string>, record string, copies bigint"""

# Channels to erase, and the rows deleted per table when a channel or video was first erased.
TAKEDOWN_CHANNELS = "channel_id string"
ERASURE_LOG = (
    "table_name string, id_column string, entity_id string, rows_deleted bigint"
)

# Streaming state and outputs. arrival_no is the arrival that delivered an item or completed a match.
NEW_VIDEO_ALERTS = "query_text string, video_id string, response_id bigint"
VIDEO_STATS = """
    video_id string, first_seen_at timestamp, first_viewcount bigint, last_seen_at timestamp,
    viewcount bigint, likecount bigint, commentcount bigint, sightings bigint"""
RESPONSE_SIZES = "source string, response_id bigint, window_no bigint, items int"
RESPONSE_HEALTH = """
    source string, window_start timestamp, responses bigint, unreadable_bodies bigint,
    empty_bodies bigint, item_count bigint"""
DIM_CHANNEL_CURRENT = f"{DIM_CHANNEL}, {_ITEM_METADATA_FIELDS}"
SUBSCRIBER_READINGS = (
    f"channel_id string, hour bigint, eligible boolean, {_ITEM_METADATA_FIELDS}"
)
SUBSCRIBER_CROSSINGS = """
    channel_id string, hour bigint, readings bigint, rises bigint, falls bigint, eligible boolean,
    last_crossed_at timestamp, first_at timestamp, first_eligible boolean"""
MATCHABLE_ITEMS = """
    is_hit boolean, response_id bigint, item_no int, fetched_micros bigint, video_id string,
    query_text string, viewcount bigint, arrival_no int"""
HIT_MATCHES = """
    search_response_id bigint, hit_no int, video_response_id bigint, item_no int,
    query_text string, video_id string, viewcount bigint, arrival_no int"""
