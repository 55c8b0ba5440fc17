-- uses: pairs, latest_videos
WITH RECURSIVE ties AS (
    SELECT 't' || query_text AS topic, 'c' || channel_id AS channel, count(*) AS weight
    FROM pairs JOIN latest_videos USING (video_id) GROUP BY ALL
), arcs AS (
    SELECT giver, taker, weight / sum(weight) OVER (PARTITION BY giver) AS share,
        count(DISTINCT giver) OVER () AS n
    FROM (SELECT topic AS giver, channel AS taker, weight FROM ties
        UNION ALL SELECT channel, topic, weight FROM ties)
), scores(node, score, iteration) AS (
    SELECT DISTINCT giver, 1 / n, 0 FROM arcs
    UNION ALL
    SELECT taker, 0.15 / n + 0.85 * sum(score * share), iteration + 1
    FROM scores JOIN arcs ON giver = node
    WHERE iteration < 20
    GROUP BY taker, n, iteration
)
SELECT node[2:] AS channel_id, count(*) AS topic_count, score AS authority
FROM scores JOIN ties ON channel = node
WHERE iteration = 20
GROUP BY node, score
