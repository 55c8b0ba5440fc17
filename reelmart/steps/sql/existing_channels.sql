-- uses: channel_changes
SELECT * FROM channel_changes SEMI JOIN prior_channels USING (channel_id)
