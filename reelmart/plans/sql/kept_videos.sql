-- uses: kept_hits, run_videos
SELECT * FROM run_videos SEMI JOIN kept_hits USING (batch_id, video_id)
