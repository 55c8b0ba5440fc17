-- uses: latest_videos
WITH shares AS (
    SELECT query_text, channel_id, count(*) AS won,
        count(*) / sum(count(*)) OVER (PARTITION BY query_text) AS share
    FROM (SELECT DISTINCT * FROM staged_queries) JOIN latest_videos USING (video_id)
    GROUP BY query_text, channel_id
)
SELECT query_text, sum(won)::BIGINT AS appearances, count(*) AS channel_count,
    first(channel_id ORDER BY won DESC, channel_id) AS leader_channel_id,
    max(share) AS leader_share, sum(share * share) AS concentration
FROM shares
GROUP BY ALL
