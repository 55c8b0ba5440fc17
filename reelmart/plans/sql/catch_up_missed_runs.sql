-- uses: kept_channels
WITH videos AS (
    SELECT * FROM kept_videos ANTI JOIN run_log USING (batch_id)
), video_members AS (
    SELECT video_id, min(batch_id) AS since, arg_min(video_title, batch_id) AS video_title
    FROM videos
    WHERE length(video_id) <= 255 AND length(video_title) <= 255
        AND length(coalesce(default_audio_language, '')) <= 10
    GROUP BY video_id
), channel_members AS (
    SELECT channel_id, min(batch_id) AS since,
        arg_max(channel_title, batch_id) AS channel_title,
        arg_min(subscriber_count, batch_id) AS subscriber_count
    FROM kept_channels ANTI JOIN run_log USING (batch_id)
    WHERE length(channel_id) <= 255 AND length(channel_title) <= 255
    GROUP BY channel_id
)
SELECT DISTINCT ON (video_id) video_id, batch_id, channel_id, viewcount, v.video_title,
    c.channel_title, c.subscriber_count
FROM videos JOIN video_members v USING (video_id) JOIN channel_members c USING (channel_id)
WHERE batch_id >= v.since AND batch_id >= c.since
ORDER BY video_id, batch_id
