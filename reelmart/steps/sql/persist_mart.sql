-- uses: refresh_mart, load_dim_date, language_members, topic_members, load_fact_channel_stat
SELECT 'dim_channel' AS table_name, count(*) AS row_count FROM load_dim_channel
UNION ALL SELECT 'dim_date', count(*) FROM load_dim_date
UNION ALL SELECT 'dim_language', count(*) FROM language_members
UNION ALL SELECT 'dim_query', count(*) FROM topic_members
UNION ALL SELECT 'dim_video', count(*) FROM load_dim_video
UNION ALL SELECT 'dim_video_query', count(*) FROM load_video_query_bridge
UNION ALL SELECT 'fact_video_stat', count(*) FROM load_fact_video_stat
UNION ALL SELECT 'fact_channel_stat', count(*) FROM load_fact_channel_stat
UNION ALL SELECT 'run_log', count(*) FROM run_log
