-- uses: hit_lists
SELECT batch_id, query_text, to_json(ids)::VARCHAR AS video_ids FROM hit_lists
