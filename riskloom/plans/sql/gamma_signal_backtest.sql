-- uses: var_target, options_features
SELECT gamma_level, gamma_signal, count(*) AS num_days, count(DISTINCT ticker) AS num_tickers,
       avg(next_day_return) AS mean_next_return, avg(var_95) AS mean_var_95,
       count(*) FILTER (next_day_return > 0) AS up_days, count(*) FILTER (next_day_return < 0) AS down_days
FROM var_target JOIN options_features USING (ticker, date)
GROUP BY gamma_level, gamma_signal
