-- uses: searchable, newest_channels
WITH offers AS (
    SELECT query_text, video_id, min(channel_id) AS channel_id,
        max(relevance) FILTER (NOT isnan(relevance)) AS score
    FROM searchable GROUP BY query_text, video_id
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY query_text ORDER BY score DESC NULLS LAST, video_id) AS n
    FROM offers LEFT JOIN newest_channels USING (channel_id)
), settings AS (
    SELECT max_results, min_subscribers::BIGINT AS min_subscribers
    FROM unnest([5, 10, 25, 50]) a(max_results),
        unnest([0, 100, 1000, 10000, 100000]) b(min_subscribers)
)
SELECT max_results, min_subscribers, count(n) AS pair_count,
    count(DISTINCT query_text) AS topic_count, count(DISTINCT video_id) AS video_count,
    count(DISTINCT channel_id) AS channel_count
FROM settings LEFT JOIN ranked ON n <= max_results AND subscriber_count >= min_subscribers
GROUP BY ALL
