-- uses: load_dim_channel
SELECT batch_id, row_id, channel_id, timezone('UTC', published_at)::DATE AS published_date,
    subscriber_count, video_count, DATE '2024-03-10' AS created_at
FROM staged_channels SEMI JOIN load_dim_channel USING (channel_id)
WHERE published_at IS NOT NULL
