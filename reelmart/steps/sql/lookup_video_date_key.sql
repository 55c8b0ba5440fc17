-- uses: first_videos
SELECT video_id, full_date, min(date_id) AS date_id
FROM first_videos JOIN prior_dates ON full_date = timezone('UTC', published_at)::DATE
GROUP BY video_id, full_date
