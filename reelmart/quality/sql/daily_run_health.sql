WITH runs AS (
    SELECT batch_id, timezone('UTC', start_date)::DATE AS run_date FROM run_log
), calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM runs
), days AS (
    SELECT run_date, count(DISTINCT batch_id) AS run_count,
        count(DISTINCT (query_text, video_id)) FILTER (video_id IS NOT NULL) AS pair_count
    FROM calendar LEFT JOIN runs USING (run_date) LEFT JOIN staged_queries USING (batch_id)
    GROUP BY run_date
), compared AS (
    SELECT *, (SELECT avg(pair_count) FROM days e
        WHERE e.run_count > 0 AND d.run_date - e.run_date BETWEEN 1 AND 7) AS usual_pairs
    FROM days d
)
SELECT *,
    CASE WHEN run_count = 0 THEN 'missed' WHEN 2 * pair_count < usual_pairs THEN 'low' ELSE 'ok' END
        AS verdict
FROM compared
