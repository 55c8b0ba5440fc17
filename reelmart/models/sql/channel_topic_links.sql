-- uses: latest_videos
SELECT DISTINCT channel_id, query_text,
    q.batch_id IN (SELECT DISTINCT batch_id FROM staged_queries ORDER BY batch_id DESC LIMIT 5)
        AS held_out
FROM staged_queries q JOIN latest_videos USING (video_id)
