-- uses: bodies
SELECT source, batch_id, error ->> '$.code' AS error_code, error ->> '$.message' AS error_message,
    count(*) AS responses, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM bodies
WHERE error IS NOT NULL
GROUP BY ALL
