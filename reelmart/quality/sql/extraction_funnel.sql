-- uses: search_items, run_channels, run_videos
SELECT b.batch_id, b.query_text, count(DISTINCT b.response_id) AS responses,
    count(s.item_no) AS returned,
    count(*) FILTER (s.item_no <= 5) AS top_five,
    count(h.item_no) AS valid_hits,
    count(c.item_no) AS channel_known,
    count(*) FILTER (c.subscriber_count >= 1000) AS big_enough,
    count(v.item_no) FILTER (c.subscriber_count >= 1000) AS with_details
FROM bodies b
LEFT JOIN sent_items s ON s.source = b.source AND s.response_id = b.response_id
LEFT JOIN (FROM search_items WHERE item_no <= 5) h
    ON h.response_id = s.response_id AND h.item_no = s.item_no
LEFT JOIN run_channels c ON c.batch_id = h.batch_id AND c.channel_id = h.channel_id
LEFT JOIN run_videos v ON v.batch_id = h.batch_id AND v.video_id = h.video_id
WHERE b.source = 'search'
GROUP BY ALL
