-- uses: clean_bars
WITH known AS (
    SELECT ticker, date, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date) AS close
    FROM clean_bars
)
SELECT ticker, date, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS day_return
FROM known
