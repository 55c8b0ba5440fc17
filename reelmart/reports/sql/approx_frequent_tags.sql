SELECT lower(trim(tag, ' ')) AS tag_text, count(DISTINCT row_id) AS approx_count
FROM (SELECT row_id, unnest(tags) AS tag FROM staged_videos)
WHERE tag_text <> ''
GROUP BY tag_text
QUALIFY approx_count >= 0.0015 * sum(approx_count) OVER ()
