WITH orphans AS (
    SELECT 'fact_channel' AS rule_name, NULL::BIGINT AS missing_id, channel_id AS missing_text
    FROM prior_channel_stats ANTI JOIN prior_channels USING (channel_id)
    UNION ALL
    SELECT 'fact_date', date_id, NULL FROM prior_channel_stats ANTI JOIN prior_dates USING (date_id)
    UNION ALL
    SELECT 'pair_video', NULL, video_id FROM staged_queries ANTI JOIN staged_videos USING (video_id)
    UNION ALL
    SELECT 'video_channel', NULL, channel_id
    FROM staged_videos
    ANTI JOIN staged_channels USING (channel_id)
    ANTI JOIN prior_channels USING (channel_id)
)
SELECT *, count(*) AS child_rows FROM orphans GROUP BY ALL
