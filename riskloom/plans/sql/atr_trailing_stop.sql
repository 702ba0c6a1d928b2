-- uses: technical_indicators
WITH RECURSIVE numbered AS (
    SELECT ticker, date, close, close - 2 * atr AS candidate,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
    FROM technical_indicators JOIN clean_bars USING (ticker, date)
    WHERE atr > 0 AND close IS NOT NULL
),
stops AS (
    SELECT ticker, n, candidate AS stop_level, false AS stopped_out, 1 AS leg FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.ticker, b.n, if(stop_level - close > 1e-9, candidate, greatest(stop_level, candidate)),
           stop_level - close > 1e-9, leg + (stop_level - close > 1e-9)::INT
    FROM stops s JOIN numbered b ON b.ticker = s.ticker AND b.n = s.n + 1
)
SELECT ticker, date, close, stop_level, stopped_out, leg FROM stops JOIN numbered USING (ticker, n)
