-- uses: video_view_growth, pairs
WITH paces AS (
    SELECT DISTINCT ON (video_id) video_id, viewcount, views_per_day
    FROM video_view_growth JOIN run_log USING (batch_id)
    WHERE epoch_us(start_date) >= (SELECT max(epoch_us(start_date)) FROM run_log) - 3 * 86400000000
    ORDER BY video_id, batch_id DESC
)
SELECT query_text,
    row_number() OVER (PARTITION BY query_text ORDER BY views_per_day DESC, video_id)::INT
        AS trend_rank,
    video_id, viewcount, views_per_day
FROM pairs JOIN paces USING (video_id)
WHERE views_per_day > 0
QUALIFY trend_rank <= 5
