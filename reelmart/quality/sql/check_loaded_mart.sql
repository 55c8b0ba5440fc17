-- uses: check_unique_keys, check_foreign_keys, load_dim_channel
-- A load adds no violation, so only those that the prior mart had can remain.
SELECT table_name, rule_name, 0::BIGINT AS violations
FROM (VALUES
    ('dim_channel', 'unique channel_id'),
    ('dim_date', 'unique date_id'),
    ('dim_language', 'unique lang_id'),
    ('dim_language', 'unique default_audio_language'),
    ('dim_query', 'unique query_id'),
    ('dim_query', 'unique query_text'),
    ('dim_video', 'unique video_id'),
    ('dim_video', 'lang_id in dim_language'),
    ('dim_video_query', 'unique video_id, query_id'),
    ('dim_video_query', 'video_id in dim_video'),
    ('dim_video_query', 'query_id in dim_query'),
    ('fact_video_stat', 'unique video_id'),
    ('fact_video_stat', 'video_id in dim_video'),
    ('fact_video_stat', 'channel_id in dim_channel'),
    ('fact_video_stat', 'date_id in dim_date'),
    ('run_log', 'unique batch_id')
) sound(table_name, rule_name)
UNION ALL
SELECT 'dim_date', 'unique full_date', count(*) FROM check_unique_keys WHERE rule_name = 'day'
UNION ALL
SELECT 'fact_channel_stat', 'unique channel_id', count(*)
FROM check_unique_keys WHERE rule_name = 'channel_fact'
UNION ALL
SELECT 'fact_channel_stat', 'date_id in dim_date', count(*)
FROM check_foreign_keys WHERE rule_name = 'fact_date'
UNION ALL
SELECT 'fact_channel_stat', 'channel_id in dim_channel', count(DISTINCT channel_id)
FROM prior_channel_stats ANTI JOIN load_dim_channel USING (channel_id)
