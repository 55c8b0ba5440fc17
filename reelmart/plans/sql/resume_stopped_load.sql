-- uses: load_fact_channel_stat
SELECT channel_id, channel_title,
    (SELECT count(*) FROM load_fact_channel_stat f WHERE f.channel_id = c.channel_id) AS fact_rows
FROM load_dim_channel c
