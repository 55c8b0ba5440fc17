-- uses: hit_lists
SELECT batch_id, query_text, coalesce(array_to_string(ids, ','), '') AS video_ids,
    len(ids)::INT AS hit_count
FROM hit_lists
