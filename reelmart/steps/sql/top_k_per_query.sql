-- uses: filter_search_scope
WITH scored AS (
    SELECT query_text, video_id, max(relevance) FILTER (NOT isnan(relevance)) AS relevance
    FROM filter_search_scope GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY query_text ORDER BY relevance DESC NULLS LAST, video_id)::INT
        AS hit_rank
FROM scored
QUALIFY hit_rank <= 5
