SELECT channel_id, batch_id, row_id, subscriber_count, timezone('UTC', start_date) AS read_at
FROM staged_channels JOIN run_log USING (batch_id)
WHERE subscriber_count IS NOT NULL
