-- uses: video_tags
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag_text) AS videos FROM video_tags)
SELECT a.tag_text AS tag_a, b.tag_text AS tag_b, count(*) AS both_count,
    a.videos AS a_count, b.videos AS b_count,
    count(*) * (SELECT count(DISTINCT video_id) FROM video_tags) / (a.videos * b.videos) AS lift
FROM counted a JOIN counted b ON a.video_id = b.video_id AND a.tag_text < b.tag_text
GROUP BY a.tag_text, b.tag_text, a.videos, b.videos
HAVING count(*) >= 5
