-- uses: listed_hits, loadable_videos
SELECT DISTINCT h.query_text, h.video_id, v.video_title, v.default_audio_language, v.video_duration,
    if(v.channel_fits, v.viewcount, NULL) AS viewcount
FROM listed_hits h
JOIN newest_channels c ON c.channel_id = h.channel_id
JOIN loadable_videos v ON v.video_id = h.video_id
WHERE c.subscriber_count >= 1000
