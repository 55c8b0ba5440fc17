-- uses: pairs
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY query_text) AS size FROM pairs)
SELECT a.query_text AS query_a, b.query_text AS query_b, count(*) AS shared_videos,
    count(*) / (a.size + b.size - count(*)) AS overlap
FROM sized a JOIN sized b ON a.video_id = b.video_id AND a.query_text < b.query_text
GROUP BY a.query_text, b.query_text, a.size, b.size
HAVING shared_videos >= 3 AND overlap >= 0.5
