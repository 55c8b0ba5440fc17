-- uses: fitting_videos
WITH bad_run AS (
    SELECT min(batch_id) AS batch_id FROM (
        SELECT batch_id FROM staged_videos
        UNION SELECT batch_id FROM staged_channels
        UNION SELECT batch_id FROM staged_queries
    ) ANTI JOIN run_log USING (batch_id)
), staged_titles AS (
    SELECT DISTINCT ON (channel_id) channel_id, channel_title
    FROM staged_channels ANTI JOIN bad_run USING (batch_id)
    WHERE length(channel_id) <= 255 AND coalesce(length(channel_title), 0) <= 255
    ORDER BY batch_id DESC, row_id DESC
), channels AS (
    SELECT * FROM staged_titles
    UNION ALL SELECT channel_id, channel_title
        FROM prior_channels ANTI JOIN staged_titles USING (channel_id)
), videos AS (
    SELECT DISTINCT ON (video_id) video_id, video_title
    FROM fitting_videos ANTI JOIN bad_run USING (batch_id)
    ORDER BY batch_id, row_id
), channel_facts AS (
    SELECT DISTINCT ON (channel_id) channel_id, subscriber_count
    FROM staged_channels ANTI JOIN bad_run USING (batch_id)
    ANTI JOIN prior_channel_stats USING (channel_id)
    WHERE published_at IS NOT NULL
    ORDER BY batch_id, row_id
), video_facts AS (
    SELECT DISTINCT ON (video_id) video_id, viewcount
    FROM staged_videos ANTI JOIN bad_run USING (batch_id) SEMI JOIN channels USING (channel_id)
    WHERE published_at IS NOT NULL AND viewcount IS NOT NULL AND likecount IS NOT NULL
    ORDER BY batch_id, row_id
)
SELECT 'channel' AS entity, channel_id AS entity_id, NULL::VARCHAR AS query_text,
    channel_title AS title, subscriber_count AS fact_value
FROM channels LEFT JOIN channel_facts USING (channel_id)
UNION ALL SELECT 'video', video_id, NULL, video_title, viewcount
    FROM videos LEFT JOIN video_facts USING (video_id)
UNION ALL SELECT DISTINCT 'pair', video_id, query_text, NULL, NULL
    FROM staged_queries ANTI JOIN bad_run USING (batch_id) SEMI JOIN videos USING (video_id)
