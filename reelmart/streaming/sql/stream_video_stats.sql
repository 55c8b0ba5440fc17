-- uses: video_items
SELECT video_id,
    timezone('UTC', min(fetched_at)) AS first_seen_at,
    arg_min(viewcount, fetch_no) AS first_viewcount,
    timezone('UTC', max(fetched_at)) AS last_seen_at,
    arg_max(viewcount, fetch_no) AS viewcount,
    arg_max(likecount, fetch_no) AS likecount,
    arg_max(commentcount, fetch_no) AS commentcount,
    count(*) AS sightings
FROM video_items
GROUP BY video_id
