WITH sightings AS (
    SELECT DISTINCT ON (video_id, batch_id) video_id, batch_id, viewcount,
        epoch_us(start_date) AS micros
    FROM staged_videos JOIN run_log USING (batch_id)
    WHERE viewcount IS NOT NULL
    ORDER BY video_id, batch_id, row_id DESC
)
SELECT n.video_id, n.batch_id, o.batch_id AS previous_batch_id, n.viewcount,
    n.viewcount - o.viewcount AS views_gained,
    if(n.micros > o.micros, views_gained / ((n.micros - o.micros) / 86400e6), NULL) AS views_per_day
FROM sightings n ASOF JOIN sightings o ON n.video_id = o.video_id AND n.batch_id > o.batch_id
