WITH finds AS (
    SELECT query_text, video_id, min(batch_id) AS found_in,
        min(batch_id) = min(min(batch_id)) OVER (PARTITION BY video_id) AS discovered,
        count(*) OVER (PARTITION BY video_id) = 1 AS exclusive
    FROM staged_queries
    GROUP BY query_text, video_id
)
SELECT query_text, count(video_id) AS video_count,
    count(*) FILTER (discovered) AS discovered_videos,
    count(*) FILTER (exclusive) AS exclusive_videos,
    max(found_in) FILTER (discovered) AS last_discovery_batch_id
FROM (SELECT DISTINCT * FROM topics WHERE query_text IS NOT NULL) LEFT JOIN finds USING (query_text)
GROUP BY query_text
