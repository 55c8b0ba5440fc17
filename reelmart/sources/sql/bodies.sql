-- Each distinct response with its list of items, which is null if the body is unreadable.
WITH responses AS (
    SELECT DISTINCT 'search' AS source, * FROM search_responses
    UNION ALL BY NAME SELECT DISTINCT 'video' AS source, * FROM video_responses
    UNION ALL BY NAME SELECT DISTINCT 'channel' AS source, * FROM channel_responses
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM responses
)
SELECT source, response_id, batch_id, fetched_at, query_text,
    CASE WHEN json_type(doc) = 'OBJECT' THEN
        CASE coalesce(json_type(doc, '$.items'), 'NULL')
            WHEN 'NULL' THEN []
            WHEN 'ARRAY' THEN json_extract(doc, '$.items[*]')
        END
    END AS items,
    if(items IS NOT NULL AND json_type(doc, '$.error') = 'OBJECT', doc -> '$.error', NULL) AS error
FROM parsed
