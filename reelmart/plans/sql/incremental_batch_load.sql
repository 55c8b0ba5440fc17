-- uses: select_top_candidates, loadable_videos
WITH kept AS (
    SELECT *, channel_fits OR channel_id IN (SELECT channel_id FROM prior_channels) AS has_fact
    FROM select_top_candidates JOIN loadable_videos USING (video_id)
    WHERE subscriber_count >= 1000
)
SELECT query_text, video_id, video_title,
    if(has_fact, channel_id, NULL) AS channel_id,
    if(has_fact, viewcount, NULL) AS viewcount,
    (SELECT greatest(timezone('UTC', max(start_date)), TIMESTAMP '2024-03-10 12:00:00')
        FROM run_log) AS next_watermark
FROM kept
