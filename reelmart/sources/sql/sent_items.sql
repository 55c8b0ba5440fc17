-- uses: bodies
SELECT * EXCLUDE (items), generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item
FROM bodies
