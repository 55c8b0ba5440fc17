SELECT default_audio_language
FROM staged_videos
GROUP BY default_audio_language
HAVING min(batch_id) > (SELECT min(batch_id) FROM staged_videos)
