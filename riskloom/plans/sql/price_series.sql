-- uses: clean_bars
SELECT ticker, date, (row_number() OVER (PARTITION BY ticker ORDER BY date))::INT AS bar_no,
       open, high, low, close, volume
FROM clean_bars SEMI JOIN watchlist USING (ticker)
