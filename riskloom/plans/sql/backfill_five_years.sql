-- uses: clean_downloads
SELECT ticker, date, close, high, low, volume, open
FROM clean_downloads SEMI JOIN watchlist USING (ticker)
WHERE date >= DATE '2025-06-30' - 1825 AND date < DATE '2025-06-30'
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, date)
