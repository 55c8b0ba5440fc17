-- uses: latest_channels
SELECT channel_id, full_date, min(date_id) AS date_id
FROM (SELECT channel_id, timezone('UTC', published_at)::DATE AS full_date FROM latest_channels)
LEFT JOIN prior_dates USING (full_date)
GROUP BY channel_id, full_date
