-- uses: plan_detail_requests
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id, entity ORDER BY entity_id) AS n
    FROM plan_detail_requests
    WHERE NOT answered
)
SELECT batch_id, entity, (n + 49) // 50 AS request_no, count(*) AS id_count,
    string_agg(entity_id, ',' ORDER BY n) AS entity_ids
FROM numbered
GROUP BY ALL
