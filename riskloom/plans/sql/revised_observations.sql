SELECT DISTINCT series_id, date, if(isfinite(TRY_CAST(value AS DOUBLE)), TRY_CAST(value AS DOUBLE), NULL) AS number
FROM macro_observations
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY series_id, date)
