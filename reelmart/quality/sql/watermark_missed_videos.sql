-- uses: searchable
WITH offers AS (
    SELECT query_text, video_id, min(published_at) AS published, min(indexed_at) AS indexed
    FROM searchable WHERE published_at IS NOT NULL GROUP BY ALL
), seen AS (
    SELECT *, (SELECT min(start_date) FROM run_log WHERE start_date >= indexed) AS started
    FROM offers
), bounded AS (
    SELECT *, (SELECT date_trunc('second', max(start_date)) FROM run_log
        WHERE start_date < started) AS watermark
    FROM seen
)
SELECT query_text, video_id, timezone('UTC', published) AS published_at,
    timezone('UTC', indexed) AS indexed_at, timezone('UTC', started) AS first_run_start,
    (epoch_us(watermark) - epoch_us(published) + 999999) // 1000000 AS lookback_seconds
FROM bounded
WHERE published < watermark
