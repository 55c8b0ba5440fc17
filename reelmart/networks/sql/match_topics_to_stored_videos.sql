-- uses: latest_videos
WITH wanted AS (
    SELECT DISTINCT query_text,
        unnest(regexp_extract_all(lower(query_text), '[\pL\pM\p{Nd}]+')) AS word
    FROM topics
), offered AS (
    SELECT DISTINCT video_id, unnest(regexp_extract_all(lower(phrase), '[\pL\pM\p{Nd}]+')) AS word
    FROM (SELECT video_id, video_title AS phrase FROM latest_videos
        UNION ALL SELECT video_id, unnest(tags) FROM latest_videos)
), found AS (
    SELECT query_text, video_id, count(*) AS words FROM wanted JOIN offered USING (word)
    GROUP BY ALL
)
SELECT query_text, video_id,
    EXISTS (FROM staged_queries q WHERE q.query_text = f.query_text AND q.video_id = f.video_id)
        AS already_paired
FROM found f
WHERE words = (SELECT count(*) FROM wanted w WHERE w.query_text = f.query_text)
