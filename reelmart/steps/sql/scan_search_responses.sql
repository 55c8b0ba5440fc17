-- uses: sent_items
SELECT response_id, item_no, item ->> '$.id.videoId' AS video_id,
    item ->> '$.snippet.channelId' AS channel_id
FROM sent_items
WHERE source = 'search'
