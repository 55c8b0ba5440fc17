-- uses: search_items
SELECT * EXCLUDE (fetched_at), EXISTS (FROM topics t WHERE t.query_text = i.query_text) AS listed
FROM search_items i
