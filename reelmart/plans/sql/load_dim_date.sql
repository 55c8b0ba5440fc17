WITH offered AS (
    SELECT timezone('UTC', published_at)::DATE AS full_date, 'channels' AS origin
    FROM staged_channels
    UNION
    SELECT timezone('UTC', published_at)::DATE, 'videos' FROM staged_videos
), unseen AS (
    SELECT full_date, min(origin) AS origin
    FROM offered ANTI JOIN prior_dates USING (full_date)
    WHERE full_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, 'prior' AS origin FROM prior_dates
UNION ALL
SELECT (SELECT greatest(max(date_id), 0) FROM prior_dates)
        + row_number() OVER (ORDER BY origin, full_date),
    full_date, year(full_date)::INT, month(full_date)::INT, day(full_date)::INT, origin
FROM unseen
