-- uses: video_tags
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS size FROM video_tags QUALIFY size >= 3
)
SELECT a.video_id AS video_a, b.video_id AS video_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.tag_text = b.tag_text AND a.video_id < b.video_id
GROUP BY a.video_id, b.video_id, a.size, b.size
HAVING similarity >= 0.75
