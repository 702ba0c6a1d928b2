-- uses: feature_panel
SELECT date_trunc('month', date)::DATE AS month_start, feature_name, count(*) AS num_rows,
       count(*) - count(cell) AS missing_rows, count(DISTINCT ticker) FILTER (cell IS NOT NULL) AS tickers_covered
FROM feature_panel UNPIVOT INCLUDE NULLS (cell FOR feature_name IN (COLUMNS(* EXCLUDE (ticker, date))))
GROUP BY ALL
