-- uses: channel_fact_offers
SELECT channel_id, full_date AS published_date, subscriber_count, video_count, created_at
FROM prior_channel_stats LEFT JOIN prior_dates USING (date_id)
UNION ALL
SELECT * EXCLUDE (batch_id, row_id)
FROM channel_fact_offers ANTI JOIN prior_channel_stats USING (channel_id)
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY batch_id, row_id) = 1
