-- uses: latest_videos
SELECT d.range::INT AS weekday_num, h.range::INT AS hour_num, count(video_id) AS video_count,
    count(DISTINCT channel_id) AS channel_count, median(viewcount) AS median_views
FROM range(1, 8) d
CROSS JOIN range(24) h
LEFT JOIN (FROM latest_videos WHERE viewcount IS NOT NULL)
    ON isodow(timezone('UTC', published_at)) = d.range
    AND hour(timezone('UTC', published_at)) = h.range
GROUP BY ALL
