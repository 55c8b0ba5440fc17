-- uses: first_videos
SELECT video_id, timezone('UTC', published_at)::DATE AS full_date, year(full_date)::INT AS year_num,
    month(full_date)::INT AS month_num, day(full_date)::INT AS day_num
FROM first_videos
