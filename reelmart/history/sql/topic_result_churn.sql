WITH results AS (
    SELECT query_text, batch_id, list(DISTINCT video_id) AS videos FROM staged_queries GROUP BY ALL
), compared AS (
    SELECT *, lag(batch_id) OVER runs AS previous_batch_id,
        coalesce(lag(videos) OVER runs, []) AS previous,
        coalesce(flatten(list(videos) OVER (
            runs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS ever
    FROM results
    WINDOW runs AS (PARTITION BY query_text ORDER BY batch_id)
)
SELECT query_text, batch_id, previous_batch_id,
    len([v FOR v IN videos IF NOT list_contains(previous, v)]) AS videos_entered,
    len([v FOR v IN previous IF NOT list_contains(videos, v)]) AS videos_left,
    len([v FOR v IN videos IF list_contains(previous, v)]) AS videos_stayed,
    len([v FOR v IN videos IF list_contains(ever, v) AND NOT list_contains(previous, v)])
        AS videos_returned
FROM compared
