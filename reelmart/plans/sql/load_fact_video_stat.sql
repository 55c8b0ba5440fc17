-- uses: fitting_videos, load_dim_channel
SELECT DISTINCT ON (video_id) video_id, channel_id,
    timezone('UTC', published_at)::DATE AS published_date, viewcount, likecount, commentcount,
    if(batch_id = (SELECT min(batch_id) FROM staged_videos), DATE '2024-03-09', DATE '2024-03-10')
        AS created_at
FROM staged_videos
SEMI JOIN fitting_videos USING (video_id)
SEMI JOIN load_dim_channel USING (channel_id)
WHERE published_at IS NOT NULL AND viewcount IS NOT NULL AND likecount IS NOT NULL
ORDER BY video_id, batch_id, row_id
