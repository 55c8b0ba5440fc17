-- uses: load_dim_channel
SELECT * FROM load_dim_channel SEMI JOIN prior_channels USING (channel_id)
