SELECT default_audio_language,
    if(min(batch_id) = (SELECT min(batch_id) FROM staged_videos), 1, 2) AS load_no
FROM staged_videos
WHERE length(coalesce(default_audio_language, '')) <= 10
GROUP BY default_audio_language
