-- uses: newest_videos, newest_channels
-- The newest video items that fit the dimension, and whether their channel's newest item does.
SELECT v.*, c.subscriber_count,
    length(c.channel_id) <= 255 AND length(c.channel_title) <= 255 AS channel_fits
FROM newest_videos v LEFT JOIN newest_channels c ON c.channel_id = v.channel_id
WHERE length(video_id) <= 255 AND length(video_title) <= 255
    AND length(coalesce(default_audio_language, '')) <= 10
