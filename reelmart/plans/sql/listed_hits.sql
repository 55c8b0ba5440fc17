-- uses: search_items
SELECT * FROM search_items WHERE item_no <= 5 AND query_text IN (SELECT query_text FROM topics)
