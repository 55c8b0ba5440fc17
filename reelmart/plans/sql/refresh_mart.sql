-- uses: load_dim_video, load_fact_video_stat, load_video_query_bridge
SELECT video_id, video_title, default_audio_language, channel_id, channel_title, published_date,
    viewcount, likecount, commentcount,
    (SELECT count(*) FROM load_video_query_bridge b WHERE b.video_id = v.video_id) AS topic_count
FROM load_dim_video v
LEFT JOIN load_fact_video_stat USING (video_id)
LEFT JOIN load_dim_channel USING (channel_id)
