-- uses: kept_videos
SELECT * FROM run_channels SEMI JOIN kept_videos USING (batch_id, channel_id)
