-- uses: kept_videos
SELECT DISTINCT batch_id, channel_id FROM kept_videos
