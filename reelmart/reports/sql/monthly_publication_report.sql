-- uses: first_videos
SELECT year(timezone('UTC', published_at))::INT AS year_num,
    month(timezone('UTC', published_at))::INT AS month_num,
    count(*) AS video_count, count(DISTINCT channel_id) AS channel_count,
    sum(coalesce(viewcount, 0))::BIGINT AS total_views,
    sum(coalesce(likecount, 0))::BIGINT AS total_likes,
    sum(coalesce(commentcount, 0))::BIGINT AS total_comments
FROM first_videos
WHERE published_at IS NOT NULL
GROUP BY ALL
