SELECT * FROM search_candidates
WHERE video_id IS NOT NULL AND kind = 'video' AND event_type = 'completed'
    AND query_text IN (SELECT query_text FROM topics)
