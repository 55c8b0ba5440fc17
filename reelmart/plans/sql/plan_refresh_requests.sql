WITH known AS (
    SELECT 'video' AS entity, video_id AS entity_id, max(epoch_us(start_date)) AS seen
    FROM staged_videos JOIN run_log USING (batch_id) GROUP BY ALL
    UNION ALL
    SELECT 'channel', channel_id, max(epoch_us(start_date))
    FROM staged_channels JOIN run_log USING (batch_id) GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY seen, entity_id) AS n
    FROM known
    WHERE seen <= (SELECT max(epoch_us(start_date)) FROM run_log) - 7 * 86400000000
)
SELECT entity, (n + 49) // 50 AS request_no, count(*) AS id_count,
    string_agg(entity_id, ',' ORDER BY n) AS entity_ids
FROM numbered
GROUP BY ALL
