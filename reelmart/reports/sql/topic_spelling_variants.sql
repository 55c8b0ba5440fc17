WITH worded AS (
    SELECT query_text, count(DISTINCT video_id) AS video_count,
        nfc_normalize(lower(trim(regexp_replace(query_text, ' +', ' ', 'g'), ' '))) AS wording
    FROM topics LEFT JOIN staged_queries USING (query_text)
    WHERE query_text IS NOT NULL
    GROUP BY query_text
)
SELECT query_text, video_count,
    first(query_text) OVER (PARTITION BY wording ORDER BY video_count DESC, query_text)
        AS preferred_text,
    count(*) OVER (PARTITION BY wording) AS spellings
FROM worded
QUALIFY spellings > 1
