-- uses: valid_items
SELECT response_id, item_no, batch_id, fetched_at, fetch_no,
    item ->> '$.id' AS video_id,
    item ->> '$.snippet.title' AS video_title,
    left(item ->> '$.snippet.description', 250) AS video_description,
    item ->> '$.snippet.defaultAudioLanguage' AS default_audio_language,
    published_at,
    item ->> '$.snippet.channelId' AS channel_id,
    counts['statistics.viewCount'] AS viewcount,
    counts['statistics.likeCount'] AS likecount,
    coalesce(counts['statistics.commentCount'], 0) AS commentcount,
    seconds AS video_duration,
    from_json(item -> '$.snippet.tags', '["VARCHAR"]') AS tags
FROM valid_items
WHERE source = 'video'
