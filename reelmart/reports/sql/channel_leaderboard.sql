-- uses: latest_videos, latest_channels
WITH totals AS (
    SELECT channel_id, count(*) AS video_count, sum(coalesce(viewcount, 0))::BIGINT AS total_views
    FROM latest_videos GROUP BY ALL
)
SELECT t.*, rank() OVER (ORDER BY total_views DESC) AS view_rank,
    sum(total_views) OVER (ORDER BY total_views DESC) / nullif(sum(total_views) OVER (), 0)
        AS cumulative_share,
    subscriber_count
FROM totals t LEFT JOIN latest_channels USING (channel_id)
