-- uses: fitting_videos
WITH known_videos AS (
    SELECT video_id, min(since) AS video_since FROM (
        SELECT video_id, '-inf'::DOUBLE AS since FROM stored_videos
        UNION ALL SELECT video_id, batch_id FROM fitting_videos
    ) GROUP BY video_id
), known_channels AS (
    SELECT channel_id, min(since) AS channel_since FROM (
        SELECT channel_id, '-inf'::DOUBLE AS since FROM prior_channels
        UNION ALL SELECT channel_id, batch_id FROM staged_channels
            WHERE length(channel_id) <= 255 AND coalesce(length(channel_title), 0) <= 255
    ) GROUP BY channel_id
), offered_pairs AS (
    SELECT video_id, query_text, batch_id FROM staged_queries
    UNION ALL SELECT video_id, query_text, NULL FROM quarantined_rows WHERE query_text IS NOT NULL
), offered_facts AS (
    SELECT * FROM staged_videos
    UNION ALL BY NAME SELECT * FROM quarantined_rows WHERE query_text IS NULL
), admissible AS (
    SELECT 'pair' AS entity, video_id, query_text, batch_id,
        (video_since <= batch_id) IS NOT TRUE AS retried
    FROM offered_pairs JOIN known_videos USING (video_id)
    ANTI JOIN (SELECT video_id, unnest(query_texts) AS query_text FROM stored_videos)
        USING (video_id, query_text)
    UNION ALL BY NAME
    SELECT 'fact' AS entity, video_id, batch_id, row_id, channel_id, viewcount,
        (greatest(video_since, channel_since) <= batch_id) IS NOT TRUE AS retried
    FROM offered_facts JOIN known_videos USING (video_id) JOIN known_channels USING (channel_id)
    ANTI JOIN stored_video_stats USING (video_id)
    WHERE published_at IS NOT NULL AND viewcount IS NOT NULL AND likecount IS NOT NULL
)
SELECT entity, video_id, query_text, batch_id, channel_id, viewcount, retried
FROM admissible
QUALIFY row_number() OVER (
    PARTITION BY entity, video_id, query_text ORDER BY retried, batch_id NULLS FIRST, row_id
) = 1
