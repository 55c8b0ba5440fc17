WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY batch_id, row_id) AS n,
        count(*) OVER (PARTITION BY video_id) AS rows_before
    FROM staged_videos
)
SELECT row_id, batch_id, video_id, viewcount,
    CASE WHEN rows_before = 1 THEN 'only' WHEN n = 1 THEN 'first' ELSE 'latest' END AS kept_as,
    rows_before
FROM numbered
WHERE n IN (1, rows_before)
