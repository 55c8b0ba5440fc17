SELECT * REPLACE (
    timezone('UTC', published_at) AS published_at, timezone('UTC', indexed_at) AS indexed_at)
FROM search_candidates
WHERE video_id IS NOT NULL AND kind = 'video' AND event_type = 'completed'
