-- uses: channel_changes
WITH compared AS (
    SELECT channel_id,
        s.channel_title IS DISTINCT FROM p.channel_title AS title_changed,
        s.channel_description IS DISTINCT FROM p.channel_description AS description_changed
    FROM channel_changes s JOIN prior_channels p USING (channel_id)
)
SELECT channel_id, if(title_changed OR description_changed, 'update', 'same') AS outcome,
    title_changed, description_changed
FROM compared
UNION ALL
SELECT channel_id, 'insert', NULL, NULL FROM channel_changes ANTI JOIN compared USING (channel_id)
UNION ALL
SELECT channel_id, 'untouched', NULL, NULL FROM prior_channels ANTI JOIN compared USING (channel_id)
