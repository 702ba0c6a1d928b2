-- uses: training_set_compatible
SELECT feature_name, min(cell) = max(cell) AS is_constant,
       if(is_constant OR min(var_95) = max(var_95), NULL, corr(cell, var_95)) AS correlation,
       coalesce(abs(correlation) > 0.99, false) AS leaks
FROM training_set_compatible UNPIVOT (cell FOR feature_name IN (COLUMNS(* EXCLUDE (ticker, date, var_95))))
GROUP BY feature_name
