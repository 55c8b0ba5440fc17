WITH per_run AS (
    SELECT DISTINCT ON (channel_id, batch_id) * FROM staged_channels
    ORDER BY channel_id, batch_id, row_id DESC
), starts AS (
    SELECT * FROM per_run
    WINDOW runs AS (PARTITION BY channel_id ORDER BY batch_id)
    QUALIFY row_number() OVER runs = 1
        OR channel_title IS DISTINCT FROM lag(channel_title) OVER runs
        OR channel_description IS DISTINCT FROM lag(channel_description) OVER runs
)
SELECT channel_id, (row_number() OVER runs)::INT AS version_no, channel_title, channel_description,
    batch_id AS from_batch_id, lead(batch_id) OVER runs AS to_batch_id
FROM starts
WINDOW runs AS (PARTITION BY channel_id ORDER BY batch_id)
