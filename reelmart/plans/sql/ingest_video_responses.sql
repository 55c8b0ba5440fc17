-- uses: video_items
SELECT * EXCLUDE (fetched_at, fetch_no, tags), len(tags)::INT AS tag_count,
    if(tags IS NULL, NULL, coalesce(array_to_string(tags, '|'), '')) AS tags_text
FROM video_items
