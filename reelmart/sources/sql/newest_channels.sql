-- uses: channel_items
SELECT * FROM channel_items QUALIFY fetch_no = max(fetch_no) OVER (PARTITION BY channel_id)
