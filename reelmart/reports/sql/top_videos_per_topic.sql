-- uses: pairs, latest_videos, latest_channels
SELECT query_text,
    row_number() OVER (PARTITION BY query_text ORDER BY viewcount DESC, video_id)::INT AS view_rank,
    video_id, video_title, channel_id, channel_title, viewcount
FROM pairs JOIN latest_videos USING (video_id) LEFT JOIN latest_channels USING (channel_id)
WHERE viewcount IS NOT NULL
QUALIFY view_rank <= 10
