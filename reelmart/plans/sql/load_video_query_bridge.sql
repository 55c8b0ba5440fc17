-- uses: fitting_videos
SELECT video_id, query_text,
    if(min(batch_id) = (SELECT min(batch_id) FROM staged_queries), 1, 2) AS load_no
FROM staged_queries SEMI JOIN fitting_videos USING (video_id)
GROUP BY video_id, query_text
