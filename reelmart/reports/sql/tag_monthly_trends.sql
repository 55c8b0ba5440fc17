-- uses: video_tags
WITH tagged AS (
    SELECT *, date_trunc('month', timezone('UTC', published_at))::DATE AS month_start
    FROM video_tags JOIN latest_videos USING (video_id)
    WHERE published_at IS NOT NULL
), monthly AS (
    SELECT tag_text, month_start, count(*) AS video_count,
        sum(coalesce(viewcount, 0))::BIGINT AS total_views
    FROM tagged GROUP BY ALL
)
SELECT m.*, coalesce(p.video_count, 0) AS previous_count,
    m.video_count / (SELECT count(DISTINCT video_id) FROM tagged WHERE month_start = m.month_start)
        AS month_share
FROM monthly m
LEFT JOIN monthly p ON p.tag_text = m.tag_text AND p.month_start = m.month_start - INTERVAL 1 MONTH
