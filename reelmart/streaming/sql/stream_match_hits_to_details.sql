-- uses: search_items, video_items
SELECT h.response_id AS search_response_id, h.item_no AS hit_no,
    v.response_id AS video_response_id, v.item_no, h.query_text, video_id, v.viewcount
FROM search_items h JOIN video_items v USING (video_id)
WHERE h.item_no <= 5 AND abs(epoch_us(h.fetched_at) - epoch_us(v.fetched_at)) <= 3600000000
