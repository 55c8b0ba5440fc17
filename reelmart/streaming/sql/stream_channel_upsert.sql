-- uses: channel_items
WITH answered AS (
    SELECT DISTINCT ON (channel_id) channel_id, channel_title, channel_description,
        timezone('UTC', fetched_at) AS updated_at
    FROM channel_items
    WHERE length(channel_id) <= 255 AND length(channel_title) <= 255
    ORDER BY channel_id, fetch_no DESC
)
SELECT * FROM answered
UNION ALL BY NAME
SELECT * FROM prior_channels ANTI JOIN answered USING (channel_id)
