-- uses: clean_downloads
SELECT ticker, d.date::VARCHAR AS date, open, high, low, close, volume, fetched_at AS ingested_at
FROM clean_downloads d SEMI JOIN watchlist USING (ticker)
WHERE fetched_at::DATE - d.date BETWEEN 0 AND 29 AND volume IS NOT NULL
