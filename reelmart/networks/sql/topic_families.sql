-- uses: pairs
WITH RECURSIVE links AS (
    SELECT DISTINCT a.query_text, b.query_text AS other FROM pairs a JOIN pairs b USING (video_id)
), reached(query_text, origin) AS (
    SELECT query_text, query_text FROM pairs
    UNION
    SELECT other, origin FROM reached JOIN links USING (query_text) WHERE origin < other
), named AS (
    SELECT query_text, min(origin) AS family_name FROM reached GROUP BY ALL
), families AS (
    SELECT family_name, count(DISTINCT query_text) AS family_topics,
        count(DISTINCT video_id) AS family_videos
    FROM named JOIN pairs USING (query_text) GROUP BY ALL
)
SELECT * FROM named JOIN families USING (family_name)
