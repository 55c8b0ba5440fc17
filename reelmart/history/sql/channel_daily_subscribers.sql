-- uses: subscriber_readings
WITH daily AS (
    SELECT channel_id, read_at::DATE AS read_on,
        arg_max(subscriber_count, (batch_id, row_id)) AS subscriber_count
    FROM subscriber_readings GROUP BY channel_id, read_on
), calendar AS (
    SELECT channel_id,
        unnest(generate_series(min(read_on), max(read_on), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM daily GROUP BY channel_id
)
SELECT c.channel_id, snapshot_date, subscriber_count, (snapshot_date - read_on)::INT AS days_stale
FROM calendar c ASOF JOIN daily d ON c.channel_id = d.channel_id AND snapshot_date >= read_on
