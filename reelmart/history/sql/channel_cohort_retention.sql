WITH active AS (
    SELECT DISTINCT channel_id, date_trunc('week', timezone('UTC', start_date))::DATE AS monday
    FROM staged_channels JOIN run_log USING (batch_id)
), cohorts AS (
    SELECT channel_id, min(monday) AS cohort_week,
        count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM active GROUP BY channel_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_channels,
    cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (channel_id)
GROUP BY cohort_week, weeks_later, cohort_size
