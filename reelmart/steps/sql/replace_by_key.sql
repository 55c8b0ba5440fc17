-- uses: latest_channels
SELECT channel_id, subscriber_count, video_count FROM latest_channels
UNION ALL
SELECT channel_id, subscriber_count, video_count
FROM prior_channel_stats ANTI JOIN staged_channels USING (channel_id)
