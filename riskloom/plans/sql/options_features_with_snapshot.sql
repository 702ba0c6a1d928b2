-- uses: options_features
SELECT *
FROM options_features
JOIN (SELECT ticker, date, max(fetched_at) AS fetched_at FROM option_chains GROUP BY ALL) USING (ticker, date)
