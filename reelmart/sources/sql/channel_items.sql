-- uses: valid_items
SELECT response_id, item_no, batch_id, fetched_at, fetch_no,
    item ->> '$.id' AS channel_id,
    item ->> '$.snippet.title' AS channel_title,
    item ->> '$.snippet.description' AS channel_description,
    counts['statistics.subscriberCount'] AS subscriber_count,
    counts['statistics.videoCount'] AS video_count,
    published_at
FROM valid_items
WHERE source = 'channel'
