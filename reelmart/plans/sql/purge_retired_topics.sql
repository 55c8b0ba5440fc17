WITH lost_videos AS (
    SELECT video_id FROM staged_queries
    EXCEPT SELECT video_id FROM staged_queries SEMI JOIN topics USING (query_text)
), lost_channels AS (
    SELECT channel_id FROM staged_videos
    EXCEPT SELECT channel_id FROM staged_videos ANTI JOIN lost_videos USING (video_id)
)
SELECT 'topic' AS entity, query_text AS entity_key, count(*) AS rows_deleted
FROM staged_queries ANTI JOIN topics USING (query_text) GROUP BY ALL
UNION ALL
SELECT 'video', video_id, count(*)
FROM staged_videos SEMI JOIN lost_videos USING (video_id) GROUP BY ALL
UNION ALL
SELECT 'channel', channel_id, count(*)
FROM staged_channels SEMI JOIN lost_channels USING (channel_id) GROUP BY ALL
