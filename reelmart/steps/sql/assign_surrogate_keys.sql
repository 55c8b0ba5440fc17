-- uses: load_dim_date
SELECT greatest(0, (SELECT max(date_id) FROM prior_dates),
        (SELECT max(date_id) FROM prior_channel_stats))
        + row_number() OVER (ORDER BY full_date) AS date_id,
    full_date, year_num, month_num, day_num
FROM load_dim_date
WHERE origin = 'channels'
