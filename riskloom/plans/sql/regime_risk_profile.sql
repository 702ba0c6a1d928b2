-- uses: var_target, macro_features
SELECT market_regime, count(*) AS num_rows, count(DISTINCT date) AS num_days,
       avg(next_day_return) AS mean_next_return, stddev_samp(next_day_return) AS std_next_return,
       avg(var_95) AS mean_var_95, min(var_95) AS worst_var_95
FROM var_target JOIN macro_features USING (date)
GROUP BY market_regime
