-- uses: nearest_expiry
WITH days AS (
    SELECT ticker, date, avg(implied_volatility) AS call_iv
    FROM nearest_expiry
    WHERE side = 'call' AND isfinite(implied_volatility)
    GROUP BY ticker, date
)
SELECT d.ticker, d.date, d.call_iv, count(*)::INT AS num_days, min(e.call_iv) AS iv_low, max(e.call_iv) AS iv_high,
       100 * (d.call_iv - iv_low) / nullif(iv_high - iv_low, 0) AS iv_rank,
       100 * count(*) FILTER (d.call_iv - e.call_iv > 1e-9) / count(*) AS iv_percentile
FROM days d JOIN days e ON e.ticker = d.ticker AND e.date BETWEEN d.date - 363 AND d.date
GROUP BY d.ticker, d.date, d.call_iv
