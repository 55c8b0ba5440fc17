SELECT * FROM staged_videos
WHERE length(video_id) <= 255 AND length(video_title) <= 255 AND video_duration IS NOT NULL
    AND length(coalesce(default_audio_language, '')) <= 10
