-- uses: latest_videos
SELECT video_id, channel_id, viewcount, median(viewcount) OVER channel AS channel_median,
    viewcount / channel_median AS times_median
FROM latest_videos
WHERE viewcount IS NOT NULL
WINDOW channel AS (PARTITION BY channel_id)
QUALIFY count(*) OVER channel >= 5 AND channel_median > 0 AND viewcount >= 10 * channel_median
