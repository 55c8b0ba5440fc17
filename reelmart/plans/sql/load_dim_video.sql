-- uses: fitting_videos
SELECT DISTINCT ON (video_id) video_id, video_title, video_description, default_audio_language,
    video_duration, len(tags)::INT AS tag_count,
    if(tags IS NULL, NULL, coalesce(array_to_string(tags, '|'), '')) AS tags_text,
    if(batch_id = (SELECT min(batch_id) FROM staged_videos), 1, 2) AS load_no
FROM fitting_videos
ORDER BY video_id, batch_id, row_id
