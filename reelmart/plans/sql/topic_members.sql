SELECT query_text, if(min(batch_id) = (SELECT min(batch_id) FROM staged_queries), 1, 2) AS load_no
FROM staged_queries
GROUP BY query_text
