WITH cells AS (
    SELECT batch_id, to_json(v) AS record, unnest([
        'video_id', 'video_title', 'video_description', 'default_audio_language', 'channel_id',
        'viewcount', 'likecount', 'commentcount', 'video_duration'
    ]) AS column_name
    FROM staged_videos v
), sized AS (
    SELECT batch_id, column_name, record ->> column_name AS cell,
        if(json_type(record, column_name) = 'VARCHAR', length(cell), try_cast(cell AS BIGINT))
            AS size
    FROM cells
)
SELECT batch_id, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, min(size) AS smallest, max(size) AS largest
FROM sized
GROUP BY ALL
