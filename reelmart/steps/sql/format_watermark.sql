SELECT query_text,
    strftime(timezone('UTC', max(start_date)), '%Y-%m-%dT%H:%M:%SZ') AS published_after
FROM staged_queries JOIN run_log USING (batch_id)
GROUP BY query_text
