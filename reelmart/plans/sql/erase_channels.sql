WITH erased_videos AS (
    SELECT video_id FROM staged_videos SEMI JOIN takedown_channels USING (channel_id)
    UNION SELECT video_id FROM stored_video_stats SEMI JOIN takedown_channels USING (channel_id)
), of_channels (table_name, entity_id) AS (
    SELECT 'staged_channels', channel_id FROM staged_channels
    UNION ALL SELECT 'prior_channels', channel_id FROM prior_channels
    UNION ALL SELECT 'prior_channel_stats', channel_id FROM prior_channel_stats
), of_videos (table_name, entity_id) AS (
    SELECT 'staged_videos', video_id FROM staged_videos
    UNION ALL SELECT 'staged_queries', video_id FROM staged_queries
    UNION ALL SELECT 'stored_videos', video_id FROM stored_videos
    UNION ALL SELECT 'stored_video_stats', video_id FROM stored_video_stats
    UNION ALL SELECT 'stored_video_topics', video_id
        FROM stored_videos, unnest(query_texts) t(topic) WHERE topic IS NOT NULL
), all_rows AS (
    SELECT *, (entity_id IN (SELECT channel_id FROM takedown_channels)) IS TRUE AS erased
    FROM of_channels
    UNION ALL SELECT *, entity_id IN (SELECT video_id FROM erased_videos) FROM of_videos
)
SELECT table_name, entity_id, count(*) AS rows_deleted, 0::BIGINT AS rows_left
FROM all_rows WHERE erased GROUP BY table_name, entity_id
UNION ALL
SELECT table_name, NULL, count(*) FILTER (erased), count(*) FILTER (NOT erased)
FROM unnest([
    'staged_channels', 'prior_channels', 'prior_channel_stats', 'staged_videos', 'staged_queries',
    'stored_videos', 'stored_video_stats', 'stored_video_topics'
]) t(table_name)
LEFT JOIN all_rows USING (table_name)
GROUP BY table_name
