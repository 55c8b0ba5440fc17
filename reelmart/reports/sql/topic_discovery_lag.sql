-- uses: first_videos
WITH lags AS (
    SELECT query_text, floor(epoch(min(start_date))) - floor(epoch(published_at)) AS seconds
    FROM staged_queries q
    JOIN run_log r ON r.batch_id = q.batch_id
    JOIN first_videos USING (video_id)
    WHERE published_at IS NOT NULL
    GROUP BY query_text, video_id, published_at
)
SELECT query_text, count(*) AS video_count,
    count(*) FILTER (seconds <= 86400) AS found_within_a_day,
    median(seconds) AS median_lag_seconds
FROM lags
GROUP BY query_text
