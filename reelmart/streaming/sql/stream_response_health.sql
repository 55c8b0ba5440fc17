-- uses: bodies
SELECT source, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', fetched_at)) AS window_start,
    count(*) AS responses,
    count(*) FILTER (items IS NULL) AS unreadable_bodies,
    count(*) FILTER (len(items) = 0) AS empty_bodies,
    coalesce(sum(len(items)), 0)::BIGINT AS item_count
FROM bodies
GROUP BY ALL
