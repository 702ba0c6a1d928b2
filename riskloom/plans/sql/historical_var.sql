-- uses: daily_returns
WITH framed AS (
    SELECT ticker, date, list_sort(list(day_return) OVER f, 'ASC', 'NULLS LAST') AS ascending,
           (count(day_return) OVER f)::INT AS num_returns,
           lead(day_return) OVER (PARTITION BY ticker ORDER BY date) AS next_return
    FROM daily_returns
    WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS 251 PRECEDING)
)
SELECT ticker, date, num_returns, ascending[k] AS hist_var_95, list_avg(ascending[1:k]) AS expected_shortfall,
       next_return < ascending[k] AS breached
FROM (SELECT *, (num_returns + 19) // 20 AS k FROM framed)
WHERE num_returns >= 20
