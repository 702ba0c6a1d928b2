-- uses: historical_var
WITH days AS (
    SELECT ticker, breached, lag(breached) OVER (PARTITION BY ticker ORDER BY date) AS earlier
    FROM historical_var
    QUALIFY breached IS NOT NULL
),
chances AS (
    SELECT *, if(breached, 0.05, 0.95) AS promised,
           count(*) OVER (PARTITION BY ticker, breached) / count(*) OVER (PARTITION BY ticker) AS observed,
           count(*) OVER (PARTITION BY ticker, earlier, breached) / count(*) OVER (PARTITION BY ticker, earlier)
               AS given_earlier,
           count(*) OVER (PARTITION BY ticker, earlier IS NULL, breached)
               / count(*) OVER (PARTITION BY ticker, earlier IS NULL) AS regardless
    FROM days
)
SELECT ticker, count(*) AS num_days, count(*) FILTER (breached) AS breaches,
       2 * sum(ln(observed / promised)) AS frequency_ratio, 2 * sum(ln(given_earlier / regardless)) AS clustering_ratio,
       frequency_ratio > 3.841 AS wrong_frequency, clustering_ratio > 3.841 AS dependent
FROM chances
GROUP BY ticker
