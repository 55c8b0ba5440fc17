-- uses: first_videos
WITH dated AS (
    SELECT *, year(timezone('UTC', published_at))::INT AS year_num,
        month(timezone('UTC', published_at))::INT AS month_num
    FROM first_videos WHERE published_at IS NOT NULL
)
SELECT grouping(default_audio_language) = 1 AS all_languages, default_audio_language, year_num,
    month_num, count(*) AS video_count, count(DISTINCT channel_id) AS channel_count,
    sum(coalesce(viewcount, 0))::BIGINT AS total_views
FROM dated
GROUP BY CUBE (default_audio_language), ROLLUP (year_num, month_num)
HAVING count(*) > 0
