-- uses: video_items
SELECT * FROM video_items QUALIFY fetch_no = max(fetch_no) OVER (PARTITION BY video_id)
