-- The twelve indicators of the rows in "series", which the statement that includes this one defines.
WITH RECURSIVE numbered AS (
    SELECT ticker, date, close, row_number() OVER w AS n, count(close) OVER w AS known,
           count(*) OVER (PARTITION BY ticker) AS total,
           last_value(close IGNORE NULLS) OVER w AS last_close,
           coalesce(close - lag(close) OVER w, 0) AS change,
           coalesce(greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)), 0) AS tr
    FROM series
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
smoothed AS (
    SELECT ticker, n, 0::DOUBLE AS gain, 0::DOUBLE AS loss, close AS fast, close AS slow, tr / 14 AS wilder
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT b.ticker, b.n,
           (13 * gain + greatest(change, 0)) / 14,
           (13 * loss + greatest(-change, 0)) / 14,
           coalesce((11 * fast + 2 * close) / 13, fast, close),
           coalesce((25 * slow + 2 * close) / 27, slow, close),
           if(b.n <= 14, wilder + tr / 14, (13 * wilder + tr) / 14)
    FROM smoothed s JOIN numbered b ON b.ticker = s.ticker AND b.n = s.n + 1
),
lines AS (
    SELECT *, if(known >= 26, fast - slow, NULL) AS macd, count_if(known >= 26) OVER w AS macd_no,
           last_close / nullif(lag(last_close) OVER w, 0) - 1 AS returns_1d,
           last_close / nullif(lag(last_close, 5) OVER w, 0) - 1 AS returns_5d
    FROM numbered JOIN smoothed USING (ticker, n)
    WINDOW w AS (PARTITION BY ticker ORDER BY n)
),
triggers AS (
    SELECT ticker, n, macd AS level FROM lines WHERE macd_no = 1
    UNION ALL
    SELECT b.ticker, b.n, 0.8 * level + 0.2 * macd
    FROM triggers t JOIN lines b ON b.ticker = t.ticker AND b.n = t.n + 1
),
framed AS (
    SELECT *, if(macd_no >= 9, level, NULL) AS macd_signal,
           if(count(close) OVER f = 20, avg(close) OVER f, NULL) AS mid,
           if(min(close) OVER f = max(close) OVER f, 0, 2 * stddev_pop(close) OVER f) AS reach,
           if(count(returns_1d) OVER f = 20, stddev_samp(returns_1d) OVER f, NULL) AS volatility_20d
    FROM lines LEFT JOIN triggers USING (ticker, n)
    WINDOW f AS (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING)
)
SELECT ticker, date,
       CASE WHEN n < 14 THEN NULL WHEN loss = 0 THEN 100 ELSE 100 * gain / (gain + loss) END AS rsi_14,
       macd, macd_signal, macd - macd_signal AS macd_diff,
       mid + reach AS bb_high, mid AS bb_mid, mid - reach AS bb_low,
       (close - (mid - reach)) / nullif(2 * reach, 0) AS bb_position,
       CASE WHEN total < 14 THEN NULL WHEN n < 14 THEN 0 ELSE wilder END AS atr,
       volatility_20d, returns_1d, returns_5d
FROM framed
