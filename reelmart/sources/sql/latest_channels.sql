SELECT DISTINCT ON (channel_id) * FROM staged_channels
ORDER BY channel_id, batch_id DESC, row_id DESC
