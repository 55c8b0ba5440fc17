WITH facts AS (
    SELECT DISTINCT ON (video_id) * FROM stored_video_stats
    ORDER BY created_at, viewcount, likecount, commentcount, channel_id, date_id
), sizes AS (
    SELECT DISTINCT ON (channel_id) channel_id, subscriber_count FROM prior_channel_stats
    ORDER BY created_at, subscriber_count
), videos AS (
    SELECT *, list_sort(list_distinct(coalesce(query_texts, []))) AS topics FROM stored_videos
)
SELECT video_id, video_title, video_duration, default_audio_language, full_date AS published_date,
    channel_id, channel_title, subscriber_count, viewcount, likecount, commentcount,
    len(topics) AS topic_count, coalesce(array_to_string(topics, '|'), '') AS topics_text
FROM videos
LEFT JOIN facts USING (video_id)
LEFT JOIN prior_dates USING (date_id)
LEFT JOIN prior_channels USING (channel_id)
LEFT JOIN sizes USING (channel_id)
