-- uses: latest_videos
WITH uploads AS (
    SELECT channel_id, epoch_us(date_trunc('second', published_at)) // 1000000 AS moment
    FROM latest_videos WHERE published_at IS NOT NULL
), spaced AS (
    SELECT channel_id, moment - lag(moment) OVER timeline AS gap,
        count(*) OVER (timeline RANGE BETWEEN CURRENT ROW AND 604799 FOLLOWING) AS in_week
    FROM uploads
    WINDOW timeline AS (PARTITION BY channel_id ORDER BY moment)
)
SELECT channel_id, count(*) AS video_count, median(gap) AS median_gap_seconds,
    max(gap) AS longest_gap_seconds, max(in_week) AS busiest_week_videos
FROM spaced
GROUP BY ALL
HAVING count(*) >= 2
