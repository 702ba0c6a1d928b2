-- uses: training_set
SELECT feature_name, cell
FROM training_set UNPIVOT INCLUDE NULLS (cell FOR feature_name IN (COLUMNS(* EXCLUDE (ticker, date, var_95))))
