-- uses: listed_hits
SELECT DISTINCT query_text, video_id, response_id
FROM listed_hits ANTI JOIN staged_queries USING (query_text, video_id)
