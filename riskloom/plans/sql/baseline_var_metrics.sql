-- uses: var_target, technical_indicators
WITH errors AS (
    SELECT ticker, var_95, var_95 + 1.645 * volatility_20d * sqrt(252) AS miss
    FROM var_target JOIN technical_indicators USING (ticker, date)
    WHERE volatility_20d IS NOT NULL
)
SELECT ticker, count(*) AS num_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       if(min(var_95) < max(var_95), 1 - avg(miss * miss) / var_pop(var_95), NULL) AS r2
FROM errors
GROUP BY ticker
