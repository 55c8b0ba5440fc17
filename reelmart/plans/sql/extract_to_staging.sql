-- uses: kept_channels
SELECT DISTINCT h.batch_id, h.query_text, h.video_id, v.video_title, v.viewcount, v.channel_id,
    c.channel_title, c.subscriber_count
FROM kept_hits h
LEFT JOIN kept_videos v ON v.batch_id = h.batch_id AND v.video_id = h.video_id
LEFT JOIN kept_channels c ON c.batch_id = h.batch_id AND c.channel_id = v.channel_id
