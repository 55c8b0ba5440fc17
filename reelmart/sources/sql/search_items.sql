-- uses: valid_items
SELECT response_id, item_no, batch_id, fetched_at, query_text,
    item ->> '$.id.videoId' AS video_id,
    item ->> '$.snippet.channelId' AS channel_id
FROM valid_items
WHERE source = 'search'
