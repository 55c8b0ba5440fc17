-- uses: pairs, latest_videos
WITH hits AS (
    SELECT query_text, viewcount, likecount + coalesce(commentcount, 0) AS reactions,
        CASE WHEN video_duration < 240 THEN 1 WHEN video_duration <= 1200 THEN 2 ELSE 3 END AS band
    FROM pairs JOIN latest_videos USING (video_id)
    WHERE video_duration IS NOT NULL AND likecount IS NOT NULL AND viewcount > 0
)
SELECT query_text,
    count(*) FILTER (band = 1) AS short_videos,
    count(*) FILTER (band = 2) AS medium_videos,
    count(*) FILTER (band = 3) AS long_videos,
    sum(reactions) FILTER (band = 1) / sum(viewcount) FILTER (band = 1) AS short_engagement,
    sum(reactions) FILTER (band = 2) / sum(viewcount) FILTER (band = 2) AS medium_engagement,
    sum(reactions) FILTER (band = 3) / sum(viewcount) FILTER (band = 3) AS long_engagement
FROM hits
GROUP BY ALL
