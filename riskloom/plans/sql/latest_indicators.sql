-- uses: technical_indicators
SELECT ticker, date, count(*) OVER (PARTITION BY ticker) AS num_bars, * EXCLUDE (ticker, date)
FROM technical_indicators
QUALIFY date = max(date) OVER (PARTITION BY ticker)
