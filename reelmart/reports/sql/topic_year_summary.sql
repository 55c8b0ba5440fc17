-- uses: load_dim_video, load_fact_video_stat, load_video_query_bridge
SELECT query_text, year(published_date)::INT AS year_num, count(*) AS video_count,
    count(DISTINCT channel_id) AS channel_count,
    count(DISTINCT [default_audio_language]) AS language_count,
    sum(viewcount)::BIGINT AS total_views, sum(likecount)::BIGINT AS total_likes,
    sum(video_duration) / 3600 AS total_hours
FROM load_video_query_bridge
JOIN load_dim_video USING (video_id)
JOIN load_fact_video_stat USING (video_id)
GROUP BY ALL
