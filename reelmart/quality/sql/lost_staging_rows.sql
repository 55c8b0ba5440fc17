SELECT batch_id, 'video' AS entity, video_id AS entity_id, 'staged_videos' AS missing_from
FROM staged_queries ANTI JOIN staged_videos USING (batch_id, video_id)
UNION
SELECT batch_id, 'video', video_id, 'staged_queries'
FROM staged_videos ANTI JOIN staged_queries USING (batch_id, video_id)
UNION
SELECT batch_id, 'channel', channel_id, 'staged_channels'
FROM staged_videos ANTI JOIN staged_channels USING (batch_id, channel_id)
UNION
SELECT batch_id, 'channel', channel_id, 'staged_videos'
FROM staged_channels ANTI JOIN staged_videos USING (batch_id, channel_id)
