-- uses: pairs, latest_videos
WITH shared AS (SELECT *, count(*) OVER (PARTITION BY video_id) AS topic_count FROM pairs)
SELECT query_text, count(*) AS video_count, count(*) - count(row_id) AS without_details,
    count(DISTINCT channel_id) AS channel_count,
    sum(coalesce(viewcount, 0))::BIGINT AS total_views,
    sum(coalesce(viewcount, 0) / topic_count) AS shared_views,
    median(viewcount) AS median_views
FROM shared LEFT JOIN latest_videos USING (video_id)
GROUP BY ALL
