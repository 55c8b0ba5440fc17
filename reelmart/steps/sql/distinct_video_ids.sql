-- uses: kept_hits
SELECT DISTINCT batch_id, video_id FROM kept_hits
