-- uses: fitting_videos
WITH spans AS (
    SELECT query_text, video_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
        (SELECT min(batch_id) FROM fitting_videos v WHERE v.video_id = q.video_id) AS video_batch_id
    FROM staged_queries q
    GROUP BY query_text, video_id
)
SELECT *,
    CASE
        WHEN video_batch_id <= last_batch_id THEN 'healed'
        WHEN video_batch_id IS NOT NULL THEN 'stranded'
        ELSE 'waiting'
    END AS outcome
FROM spans
WHERE video_batch_id IS NULL OR video_batch_id > first_batch_id
