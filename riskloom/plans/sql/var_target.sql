-- uses: daily_returns
WITH ahead AS (
    SELECT ticker, date, lead(day_return) OVER (PARTITION BY ticker ORDER BY date) AS next_day_return
    FROM daily_returns
)
SELECT *, abs(next_day_return) * sqrt(252) AS realized_vol, -1.645 * realized_vol AS var_95
FROM ahead
WHERE next_day_return IS NOT NULL
