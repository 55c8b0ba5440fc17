-- uses: latest_videos, latest_channels
WITH aged AS (
    SELECT video_id, viewcount, subscriber_count, video_duration,
        (epoch_us(start_date) - epoch_us(v.published_at)) / 86400e6 AS age
    FROM latest_videos v JOIN run_log USING (batch_id) JOIN latest_channels USING (channel_id)
)
SELECT video_id, ln(1 + viewcount) AS log_views, ln(1 + subscriber_count) AS log_subscribers,
    ln(1 + video_duration) AS log_duration, ln(1 + age) AS log_age
FROM aged
WHERE viewcount >= 0 AND subscriber_count >= 0 AND video_duration >= 0 AND age >= 0
