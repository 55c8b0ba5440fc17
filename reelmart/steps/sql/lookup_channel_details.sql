-- uses: kept_channels
SELECT * EXCLUDE (response_id, item_no, fetched_at, fetch_no) FROM kept_channels
