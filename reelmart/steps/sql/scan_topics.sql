SELECT query_text, count(DISTINCT batch_id) AS runs_searched
FROM topics LEFT JOIN search_responses USING (query_text)
WHERE query_text IS NOT NULL
GROUP BY ALL
