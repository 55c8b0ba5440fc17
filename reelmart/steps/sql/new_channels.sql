-- uses: channel_changes
SELECT * FROM channel_changes ANTI JOIN prior_channels USING (channel_id)
