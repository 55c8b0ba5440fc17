WITH linked AS (
    SELECT *, lag(row_id) OVER (PARTITION BY video_id ORDER BY batch_id, row_id) AS previous_row_id
    FROM staged_videos
), compared AS (
    SELECT n.row_id, unnest([
        if(n.video_title IS DISTINCT FROM o.video_title, 'video_title', NULL),
        if(n.video_description IS DISTINCT FROM o.video_description, 'video_description', NULL),
        if(n.default_audio_language IS DISTINCT FROM o.default_audio_language,
            'default_audio_language', NULL),
        if(n.tags IS DISTINCT FROM o.tags, 'tags', NULL)
    ]) AS column_name, n.video_id, n.batch_id, n.previous_row_id
    FROM linked n JOIN staged_videos o ON o.row_id = n.previous_row_id
)
SELECT * FROM compared WHERE column_name IS NOT NULL
