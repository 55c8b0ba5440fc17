-- uses: channel_items
WITH readings AS (
    SELECT *, subscriber_count >= 1000 AS big,
        lag(subscriber_count >= 1000) OVER (PARTITION BY channel_id ORDER BY fetch_no) AS was_big
    FROM channel_items
)
SELECT channel_id, count(*) AS readings,
    count(*) FILTER (big AND NOT was_big) AS rises,
    count(*) FILTER (was_big AND NOT big) AS falls,
    arg_max(big, fetch_no) AS eligible,
    timezone('UTC', max(fetched_at) FILTER (big <> was_big)) AS last_crossed_at
FROM readings
GROUP BY ALL
