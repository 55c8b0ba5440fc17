-- uses: check_column_rules, fitting_videos, load_dim_channel
WITH targets(table_name, column_name, target_table) AS (VALUES
    ('staged_videos', 'video_id', 'dim_video'),
    ('staged_videos', 'video_title', 'dim_video'),
    ('staged_videos', 'video_duration', 'dim_video'),
    ('staged_videos', 'default_audio_language', 'dim_video'),
    ('staged_videos', 'default_audio_language', 'dim_language'),
    ('staged_videos', 'published_at', 'fact_video_stat'),
    ('staged_videos', 'viewcount', 'fact_video_stat'),
    ('staged_videos', 'likecount', 'fact_video_stat'),
    ('staged_channels', 'channel_id', 'dim_channel'),
    ('staged_channels', 'channel_title', 'dim_channel'),
    ('staged_channels', 'published_at', 'fact_channel_stat')
), runs AS (
    SELECT 'staged_videos' AS table_name, row_id, batch_id FROM staged_videos
    UNION ALL SELECT 'staged_channels', row_id, batch_id FROM staged_channels
), refused AS (
    SELECT batch_id, target_table, column_name || ': ' || rule_name AS reason
    FROM check_column_rules
    JOIN targets USING (table_name, column_name)
    JOIN runs USING (table_name, row_id)
    UNION ALL SELECT batch_id, 'dim_video_query', 'video_id: no_parent'
    FROM staged_queries ANTI JOIN fitting_videos USING (video_id)
    UNION ALL SELECT batch_id, 'fact_video_stat', 'video_id: no_parent'
    FROM staged_videos ANTI JOIN fitting_videos USING (video_id)
    UNION ALL SELECT batch_id, 'fact_video_stat', 'channel_id: no_parent'
    FROM staged_videos ANTI JOIN load_dim_channel USING (channel_id)
    UNION ALL SELECT batch_id, 'fact_channel_stat', 'channel_id: no_parent'
    FROM staged_channels ANTI JOIN load_dim_channel USING (channel_id)
)
SELECT *, count(*) AS refused_rows FROM refused GROUP BY ALL
