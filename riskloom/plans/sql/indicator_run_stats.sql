-- uses: clean_bars
SELECT count(bars) AS total_processed, coalesce(sum(bars), 0)::BIGINT AS total_stored,
       coalesce(list(ticker ORDER BY ticker) FILTER (bars IS NULL), []) AS failed
FROM watchlist LEFT JOIN (SELECT ticker, count(*) AS bars FROM clean_bars GROUP BY ticker) USING (ticker)
