-- uses: sent_items
SELECT response_id, item_no,
    item ->> '$.id' AS channel_id,
    item ->> '$.snippet.title' AS channel_title,
    item ->> '$.snippet.description' AS channel_description,
    item ->> '$.statistics.subscriberCount' AS subscriber_count,
    item ->> '$.statistics.videoCount' AS video_count,
    item ->> '$.snippet.publishedAt' AS published_at
FROM sent_items
WHERE source = 'channel'
