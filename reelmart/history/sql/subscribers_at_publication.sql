-- uses: first_videos, subscriber_readings
SELECT DISTINCT ON (video_id) video_id, v.channel_id,
    timezone('UTC', v.published_at) AS published_at, subscriber_count, read_at
FROM first_videos v
LEFT JOIN subscriber_readings r
    ON r.channel_id = v.channel_id AND read_at <= timezone('UTC', v.published_at)
ORDER BY video_id, read_at DESC, r.batch_id DESC, r.row_id DESC
