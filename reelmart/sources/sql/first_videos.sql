SELECT DISTINCT ON (video_id) * FROM staged_videos ORDER BY video_id, batch_id, row_id
