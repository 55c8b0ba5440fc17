WITH keyed AS (
    SELECT 'channel' AS rule_name, NULL::BIGINT AS key_id, channel_id AS key_text,
        NULL::VARCHAR AS query_text
    FROM prior_channels
    UNION ALL SELECT 'date_id', date_id, NULL, NULL FROM prior_dates
    UNION ALL SELECT 'day', NULL, full_date::VARCHAR, NULL FROM prior_dates
    UNION ALL SELECT 'channel_fact', NULL, channel_id, NULL FROM prior_channel_stats
    UNION ALL SELECT 'run', batch_id, NULL, NULL FROM run_log
    UNION ALL SELECT 'staged_video', batch_id, video_id, NULL FROM staged_videos
    UNION ALL SELECT 'staged_channel', batch_id, channel_id, NULL FROM staged_channels
    UNION ALL SELECT 'staged_pair', batch_id, video_id, query_text FROM staged_queries
)
SELECT *, count(*) AS copies FROM keyed GROUP BY ALL HAVING copies > 1
