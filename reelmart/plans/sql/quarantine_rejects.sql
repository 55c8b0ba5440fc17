-- uses: item_fields
SELECT source, response_id, 0 AS item_no, batch_id, 'body' AS bad_fields
FROM bodies WHERE items IS NULL
UNION ALL
SELECT source, response_id, item_no, batch_id, string_agg(field_path, ',' ORDER BY field_path)
FROM item_fields WHERE is_bad GROUP BY ALL
