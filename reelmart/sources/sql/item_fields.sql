-- uses: sent_items
-- Each listed field of each item, with its typed value where it is a count, time or duration.
WITH fields(source, field_path, format, required) AS (VALUES
    ('search', 'id.videoId', 'text', true),
    ('search', 'snippet.channelId', 'text', true),
    ('video', 'id', 'text', true),
    ('video', 'snippet.title', 'text', true),
    ('video', 'snippet.description', 'text', true),
    ('video', 'snippet.channelId', 'text', true),
    ('video', 'snippet.publishedAt', 'time', true),
    ('video', 'statistics.viewCount', 'count', true),
    ('video', 'statistics.likeCount', 'count', true),
    ('video', 'statistics.commentCount', 'count', false),
    ('video', 'contentDetails.duration', 'duration', true),
    ('channel', 'id', 'text', true),
    ('channel', 'snippet.title', 'text', true),
    ('channel', 'snippet.description', 'text', true),
    ('channel', 'snippet.publishedAt', 'time', true),
    ('channel', 'statistics.subscriberCount', 'count', true),
    ('channel', 'statistics.videoCount', 'count', true)
), sent AS (
    SELECT * EXCLUDE (item), json_extract_string(item, '$.' || field_path) AS sent_text
    FROM sent_items JOIN fields USING (source)
), typed AS (
    SELECT *,
        CASE WHEN format = 'count' AND regexp_full_match(sent_text, '[0-9]{1,18}')
            THEN try_cast(sent_text AS BIGINT) END AS as_count,
        CASE WHEN format = 'time' AND sent_text NOT LIKE '0000%' AND regexp_full_match(
                sent_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?Z')
            THEN try_cast(rtrim(sent_text, 'Z') AS TIMESTAMP) END AS as_time,
        CASE WHEN format = 'duration' AND sent_text[-1] NOT IN ('P', 'T') AND regexp_full_match(
                sent_text, 'P(\d{1,6}W)?(\d{1,6}D)?(T(\d{1,6}H)?(\d{1,6}M)?(\d{1,6}S)?)?')
            THEN list_sum([
                try_cast(part[:-2] AS BIGINT)
                    * [604800, 86400, 3600, 60, 1][strpos('WDHMS', part[-1])]
                FOR part IN regexp_extract_all(sent_text, '\d{1,6}[WDHMS]')
            ])::BIGINT END AS as_seconds
    FROM sent
)
SELECT *,
    CASE WHEN sent_text IS NULL THEN required
        ELSE format <> 'text' AND as_count IS NULL AND as_time IS NULL AND as_seconds IS NULL
    END AS is_bad
FROM typed
