SELECT 'language' AS dimension_name, default_audio_language AS member_text FROM staged_videos
UNION
SELECT 'topic', query_text FROM staged_queries
