-- uses: listed_hits, run_videos, run_channels
SELECT batch_id, 'video' AS entity, video_id AS entity_id, count(*) AS hit_count,
    count(fetch_no) > 0 AS answered
FROM listed_hits LEFT JOIN run_videos USING (batch_id, video_id) GROUP BY ALL
UNION ALL
SELECT batch_id, 'channel', channel_id, count(*), count(fetch_no) > 0
FROM listed_hits LEFT JOIN run_channels USING (batch_id, channel_id) GROUP BY ALL
