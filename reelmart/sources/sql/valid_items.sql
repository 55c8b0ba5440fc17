-- uses: item_fields
WITH typed AS (
    SELECT source, response_id, item_no,
        max(as_time) AS published_at,
        max(as_seconds) AS seconds,
        map_from_entries(list((field_path, as_count))) AS counts
    FROM item_fields
    GROUP BY ALL
    HAVING NOT bool_or(is_bad)
)
SELECT *, row_number() OVER (ORDER BY fetched_at, response_id, item_no) AS fetch_no
FROM sent_items JOIN typed USING (source, response_id, item_no)
