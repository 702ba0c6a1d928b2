-- uses: var_target, sentiment_features
WITH pairs AS (
    SELECT ticker, sentiment_score AS x, next_day_return AS y
    FROM var_target JOIN sentiment_features USING (ticker, date)
)
SELECT ticker, count(*) AS num_days,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS return_correlation,
       if(min(x) < max(x) AND min(abs(y)) < max(abs(y)), corr(x, abs(y)), NULL) AS risk_correlation
FROM pairs
GROUP BY ticker
HAVING num_days >= 3
