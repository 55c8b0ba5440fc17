-- uses: sent_items
SELECT response_id, item_no,
    item ->> '$.id' AS video_id,
    item ->> '$.snippet.title' AS video_title,
    item ->> '$.snippet.description' AS video_description,
    item ->> '$.snippet.defaultAudioLanguage' AS default_audio_language,
    item ->> '$.snippet.publishedAt' AS published_at,
    item ->> '$.snippet.channelId' AS channel_id,
    item ->> '$.statistics.viewCount' AS viewcount,
    item ->> '$.statistics.likeCount' AS likecount,
    item ->> '$.statistics.commentCount' AS commentcount,
    item ->> '$.contentDetails.duration' AS video_duration,
    CASE WHEN json_type(item, '$.snippet.tags') = 'ARRAY'
        THEN coalesce(array_to_string(item ->> '$.snippet.tags[*]', '|'), '') END AS tags
FROM sent_items
WHERE source = 'video'
