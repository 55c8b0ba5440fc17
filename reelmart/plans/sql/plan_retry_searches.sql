-- uses: bodies
WITH due AS (
    SELECT DISTINCT batch_id, query_text
    FROM topics, (SELECT DISTINCT batch_id FROM search_responses)
    WHERE query_text IS NOT NULL
), tries AS (
    SELECT *,
        CASE WHEN items IS NULL THEN 'unreadable' WHEN error IS NOT NULL THEN 'error' END AS why
    FROM bodies
    WHERE source = 'search'
)
SELECT batch_id, query_text, count(response_id) AS attempts,
    coalesce(last(why ORDER BY fetched_at, response_id), 'unanswered') AS failure
FROM due LEFT JOIN tries USING (batch_id, query_text)
GROUP BY batch_id, query_text
HAVING count(why) = count(response_id)
