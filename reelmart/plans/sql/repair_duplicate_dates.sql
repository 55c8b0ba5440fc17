WITH days AS (
    SELECT *, min(date_id) OVER (PARTITION BY full_date) AS survivor FROM prior_dates
)
SELECT DISTINCT ON (channel_id) channel_id, survivor AS date_id, full_date, subscriber_count,
    video_count, created_at
FROM prior_channel_stats JOIN days USING (date_id) SEMI JOIN prior_channels USING (channel_id)
ORDER BY channel_id, created_at NULLS LAST, subscriber_count NULLS LAST, video_count NULLS LAST,
    survivor
