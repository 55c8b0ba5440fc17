-- uses: hit_lists
SELECT batch_id, query_text, unnest(ids) AS video_id FROM hit_lists
