SELECT query_text, video_id
FROM staged_queries
GROUP BY query_text, video_id
HAVING min(batch_id) > (SELECT min(batch_id) FROM staged_queries)
