-- uses: video_items, channel_items
WITH ids AS (
    SELECT 'video' AS source, batch_id, count(*) AS fetches,
        count(DISTINCT (viewcount, likecount, commentcount)) AS versions
    FROM video_items GROUP BY batch_id, video_id
    UNION ALL
    SELECT 'channel', batch_id, count(*), count(DISTINCT (subscriber_count, video_count))
    FROM channel_items GROUP BY batch_id, channel_id
)
SELECT source, batch_id, count(*) AS distinct_ids,
    (sum(fetches) - count(*))::BIGINT AS repeated_answers, max(fetches) AS most_answers,
    count(*) FILTER (versions > 1) AS changed_ids
FROM ids
GROUP BY ALL
