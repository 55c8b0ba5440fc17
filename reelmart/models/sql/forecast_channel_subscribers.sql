-- uses: subscriber_readings
WITH per_run AS (
    SELECT DISTINCT ON (channel_id, batch_id) *,
        max(read_at) OVER (PARTITION BY channel_id) + INTERVAL 7 DAY AS forecast_at
    FROM subscriber_readings
    ORDER BY channel_id, batch_id, row_id DESC
)
SELECT channel_id, count(*) AS readings, forecast_at,
    regr_intercept(subscriber_count, epoch_us(read_at) - epoch_us(forecast_at))
        AS forecast_subscribers
FROM per_run
GROUP BY channel_id, forecast_at
HAVING count(DISTINCT read_at) >= 3
