-- uses: channel_items
SELECT * EXCLUDE (fetched_at, fetch_no) FROM channel_items
