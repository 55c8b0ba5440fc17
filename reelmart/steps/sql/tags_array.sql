-- uses: sent_items
SELECT response_id, item_no, generate_subscripts(tags, 1)::INT AS tag_no, unnest(tags) AS tag
FROM (SELECT *, item ->> '$.snippet.tags[*]' AS tags FROM sent_items WHERE source = 'video')
