-- uses: channel_changes
SELECT * FROM channel_changes
UNION ALL
SELECT * FROM prior_channels ANTI JOIN channel_changes USING (channel_id)
