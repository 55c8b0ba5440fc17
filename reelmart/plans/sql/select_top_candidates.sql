-- uses: searchable
WITH scored AS (
    SELECT query_text, video_id, max(relevance) FILTER (NOT isnan(relevance)) AS relevance
    FROM searchable
    WHERE NOT EXISTS (FROM run_log)
        OR published_at >= (SELECT date_trunc('second', max(start_date)) FROM run_log)
    GROUP BY ALL
)
SELECT query_text, video_id,
    row_number() OVER (PARTITION BY query_text ORDER BY relevance DESC NULLS LAST, video_id)::INT
        AS hit_rank,
    relevance
FROM scored
QUALIFY hit_rank <= 5
