WITH keyed AS (
    SELECT 'staged_videos' AS table_name, batch_id, [video_id] AS id FROM staged_videos
    UNION ALL SELECT 'staged_channels', batch_id, [channel_id] FROM staged_channels
    UNION ALL SELECT 'staged_queries', batch_id, [query_text, video_id] FROM staged_queries
), dated AS (
    SELECT *, min(batch_id) OVER (PARTITION BY table_name, id) AS since FROM keyed
)
SELECT table_name, batch_id, count(*) AS staged_rows,
    count(DISTINCT id) FILTER (since = batch_id) AS new_keys,
    count(DISTINCT id) FILTER (since < batch_id) AS known_keys,
    count(*) - count(DISTINCT id) AS repeated_rows,
    (SELECT count(DISTINCT id) FROM keyed k
        WHERE k.table_name = d.table_name AND k.batch_id <= d.batch_id) AS keys_so_far,
    batch_id IN (SELECT batch_id FROM run_log) AS logged
FROM dated d
GROUP BY table_name, batch_id
