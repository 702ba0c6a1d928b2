-- uses: clean_bars
WITH RECURSIVE numbered AS (
    SELECT ticker, date, row_number() OVER w AS n, count(*) OVER (PARTITION BY ticker) AS total,
           coalesce(close - lag(close) OVER w, 0) AS change,
           coalesce(greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)), 0) AS tr
    FROM clean_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
smoothed AS (
    SELECT ticker, n, p, 0::DOUBLE AS gain, 0::DOUBLE AS loss, tr / p AS wilder
    FROM (SELECT *, unnest([7, 14, 28]) AS p FROM numbered WHERE n = 1)
    UNION ALL
    SELECT b.ticker, b.n, p,
           ((p - 1) * gain + greatest(change, 0)) / p,
           ((p - 1) * loss + greatest(-change, 0)) / p,
           if(b.n <= p, wilder + tr / p, ((p - 1) * wilder + tr) / p)
    FROM smoothed s JOIN numbered b ON b.ticker = s.ticker AND b.n = s.n + 1
)
SELECT ticker, date, p AS period,
       CASE WHEN n < p THEN NULL WHEN loss = 0 THEN 100 ELSE 100 * gain / (gain + loss) END AS rsi,
       CASE WHEN total < p THEN NULL WHEN n < p THEN 0 ELSE wilder END AS atr
FROM smoothed JOIN numbered USING (ticker, n)
