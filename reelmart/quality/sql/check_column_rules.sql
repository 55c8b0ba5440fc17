WITH rules(table_name, column_name, required, max_length) AS (VALUES
    ('staged_videos', 'video_id', false, 255),
    ('staged_videos', 'channel_id', false, 255),
    ('staged_videos', 'video_title', true, 255),
    ('staged_videos', 'default_audio_language', false, 10),
    ('staged_videos', 'published_at', true, NULL),
    ('staged_videos', 'viewcount', true, NULL),
    ('staged_videos', 'likecount', true, NULL),
    ('staged_videos', 'video_duration', true, NULL),
    ('staged_channels', 'channel_id', false, 255),
    ('staged_channels', 'channel_title', false, 255),
    ('staged_channels', 'published_at', true, NULL)
), records AS (
    SELECT 'staged_videos' AS table_name, row_id, to_json(v) AS record FROM staged_videos v
    UNION ALL SELECT 'staged_channels', row_id, to_json(c) FROM staged_channels c
), cells AS (
    SELECT *, length(record ->> column_name)::INT AS actual_length
    FROM records JOIN rules USING (table_name)
)
SELECT table_name, row_id, column_name,
    if(actual_length IS NULL, 'not_null', 'max_length') AS rule_name, actual_length
FROM cells
WHERE (required AND actual_length IS NULL) OR actual_length > max_length
