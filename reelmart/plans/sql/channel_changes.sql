SELECT DISTINCT ON (channel_id) channel_id, channel_title, channel_description
FROM staged_channels
WHERE length(channel_id) <= 255 AND length(coalesce(channel_title, '')) <= 255
ORDER BY channel_id, batch_id DESC, row_id DESC
