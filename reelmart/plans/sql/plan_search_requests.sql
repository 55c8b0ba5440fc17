SELECT DISTINCT query_text,
    (SELECT strftime(timezone('UTC', max(start_date)), '%Y-%m-%dT%H:%M:%SZ') FROM run_log)
        AS published_after,
    'video' AS kind, 'completed' AS event_type, 'relevance' AS order_by,
    'en' AS relevance_language, 5 AS max_results
FROM topics
WHERE query_text IS NOT NULL
