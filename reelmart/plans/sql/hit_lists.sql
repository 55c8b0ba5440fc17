-- uses: kept_hits
WITH answers AS (
    SELECT DISTINCT ON (batch_id, query_text) response_id FROM search_responses
    ORDER BY batch_id, query_text, fetched_at DESC, response_id DESC
), lists AS (
    SELECT batch_id, query_text, list(video_id ORDER BY item_no) AS ids
    FROM kept_hits SEMI JOIN answers USING (response_id)
    GROUP BY ALL
), searches AS (
    SELECT DISTINCT batch_id, query_text
    FROM (SELECT DISTINCT batch_id FROM search_responses), topics
    WHERE query_text IS NOT NULL
)
SELECT batch_id, query_text, coalesce(ids, []) AS ids
FROM searches LEFT JOIN lists USING (batch_id, query_text)
