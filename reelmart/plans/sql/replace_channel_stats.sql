-- uses: channel_fact_offers
SELECT channel_id, full_date AS published_date, subscriber_count, video_count, created_at
FROM prior_channel_stats LEFT JOIN prior_dates USING (date_id)
ANTI JOIN channel_fact_offers USING (channel_id)
UNION ALL
SELECT * EXCLUDE (batch_id, row_id)
FROM channel_fact_offers
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY batch_id DESC, row_id DESC) = 1
