-- uses: latest_videos
SELECT DISTINCT video_id, lower(trim(tag, ' ')) AS tag_text
FROM (SELECT video_id, unnest(tags) AS tag FROM latest_videos)
WHERE tag_text <> ''
