-- uses: pairs, video_tags
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY tag_text) AS all_videos FROM video_tags
    WHERE NOT EXISTS (FROM topics WHERE lower(trim(query_text, ' ')) = tag_text)
), scored AS (
    SELECT query_text, tag_text, count(*) AS topic_videos, all_videos,
        count(*) * count(*) / all_videos AS score
    FROM pairs JOIN counted USING (video_id)
    GROUP BY query_text, tag_text, all_videos
    HAVING count(*) >= 2
)
SELECT query_text,
    row_number() OVER (PARTITION BY query_text ORDER BY score DESC, tag_text)::INT
        AS suggestion_rank,
    tag_text, topic_videos, all_videos, score
FROM scored
QUALIFY suggestion_rank <= 3
