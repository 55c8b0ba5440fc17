-- uses: filter_published_after
SELECT (SELECT timezone('UTC', max(start_date)) FROM run_log) AS watermark,
    count(DISTINCT video_id) AS videos_since
FROM filter_published_after
WHERE kind = 'video' AND event_type = 'completed'
