SELECT DISTINCT ON (video_id, batch_id)
    video_id, batch_id, start_date AS seen_at, channel_id, viewcount, likecount, commentcount
FROM staged_videos JOIN run_log USING (batch_id)
ORDER BY video_id, batch_id, row_id DESC
