-- uses: daily_returns
WITH pairs AS (
    SELECT own.ticker, own.day_return AS y, market.day_return AS x
    FROM daily_returns own JOIN daily_returns market ON market.date = own.date AND market.ticker = 'SPY'
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT ticker, count(*) AS num_days, if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM pairs
GROUP BY ticker
HAVING num_days >= 20
