-- uses: feature_panel
WITH cells AS (
    SELECT feature_name, if(date < '2025-04-01', cell, NULL) AS past, if(date >= '2025-04-01', cell, NULL) AS recent
    FROM feature_panel UNPIVOT INCLUDE NULLS (cell FOR feature_name IN (COLUMNS(* EXCLUDE (ticker, date))))
)
SELECT feature_name, avg(past) AS past_mean, avg(recent) AS recent_mean,
       if(min(past) < max(past), (recent_mean - past_mean) / stddev_samp(past), NULL) AS shift,
       min(recent) < min(past) OR max(recent) > max(past) AS leaves_past_range
FROM cells
GROUP BY feature_name
