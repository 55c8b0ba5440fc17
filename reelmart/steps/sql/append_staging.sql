-- uses: kept_channels
WITH staged AS (
    SELECT 'staged_videos' AS table_name, batch_id FROM staged_videos
    UNION ALL SELECT 'staged_videos', batch_id FROM kept_videos
    UNION ALL SELECT 'staged_channels', batch_id FROM staged_channels
    UNION ALL SELECT 'staged_channels', batch_id FROM kept_channels
    UNION ALL SELECT 'staged_queries', batch_id FROM staged_queries
    UNION ALL SELECT 'staged_queries', batch_id
    FROM (SELECT query_text, video_id, batch_id FROM kept_hits EXCEPT FROM staged_queries)
)
SELECT *, count(*) AS row_count FROM staged GROUP BY ALL
