-- uses: daily_returns
WITH days AS (
    SELECT date, count(*) AS num_tickers, avg(day_return) AS portfolio_return
    FROM daily_returns SEMI JOIN watchlist USING (ticker)
    WHERE day_return IS NOT NULL
    GROUP BY date
)
SELECT *, if(count(*) OVER f = 20, stddev_samp(portfolio_return) OVER f, NULL) AS volatility_20d,
       -1.645 * volatility_20d * sqrt(252) AS var_95
FROM days
WINDOW f AS (ORDER BY date ROWS 19 PRECEDING)
