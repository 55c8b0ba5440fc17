SELECT * REPLACE (
    timezone('UTC', published_at) AS published_at, timezone('UTC', indexed_at) AS indexed_at)
FROM search_candidates c
WHERE NOT EXISTS (FROM run_log)
    OR c.published_at >= (SELECT date_trunc('second', max(start_date)) FROM run_log)
