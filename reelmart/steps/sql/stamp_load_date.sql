-- uses: first_videos
SELECT video_id, viewcount, likecount, commentcount, DATE '2024-03-10' AS created_at
FROM first_videos
