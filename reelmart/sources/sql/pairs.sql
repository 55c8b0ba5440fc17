SELECT DISTINCT query_text, video_id FROM staged_queries
