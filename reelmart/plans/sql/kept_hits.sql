-- uses: listed_hits, run_channels
SELECT h.* FROM listed_hits h JOIN run_channels c USING (batch_id, channel_id)
WHERE c.subscriber_count >= 1000
