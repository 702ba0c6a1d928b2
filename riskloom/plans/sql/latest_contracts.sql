SELECT DISTINCT * EXCLUDE (implied_volatility), if(isfinite(implied_volatility), implied_volatility, NULL) AS iv
FROM option_chains
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, date)
