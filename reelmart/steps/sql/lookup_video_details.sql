-- uses: kept_videos, ingest_video_responses
SELECT * EXCLUDE (response_id, item_no)
FROM ingest_video_responses SEMI JOIN kept_videos USING (response_id, item_no)
