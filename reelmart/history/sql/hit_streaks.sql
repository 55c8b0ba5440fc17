WITH runs AS (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS run_no FROM run_log
), held AS (
    SELECT DISTINCT query_text, video_id, run_no,
        run_no - dense_rank() OVER (PARTITION BY query_text, video_id ORDER BY run_no) AS streak
    FROM staged_queries JOIN runs USING (batch_id)
), streaks AS (
    SELECT query_text, video_id, streak, count(*) AS size, max(run_no) AS last_run
    FROM held GROUP BY ALL
)
SELECT query_text, video_id, sum(size)::BIGINT AS run_count, count(*) AS streak_count,
    max(size) AS longest_streak,
    max(if(last_run = (SELECT count(*) FROM runs), size, 0)) AS current_streak
FROM streaks
GROUP BY query_text, video_id
