-- uses: kept_hits
SELECT * EXCLUDE (fetched_at) FROM kept_hits
