-- uses: item_fields
SELECT source, response_id, item_no, field_path, sent_text, as_count AS typed_value
FROM item_fields
WHERE format = 'count' AND sent_text IS NOT NULL
