-- uses: revised_observations, options_features
WITH days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day FROM macro_observations
),
recent AS (
    SELECT day, series_id, number, row_number() OVER (PARTITION BY day, series_id ORDER BY date DESC) AS age
    FROM days LEFT JOIN revised_observations ON date <= day
    WHERE isodow(day) <= 5
    QUALIFY age <= 10
),
wide AS (
    SELECT day, max(number) FILTER (series_id = '^VIX' AND age = 1) AS vix,
           max(number) FILTER (series_id = 'UUP' AND age = 1) AS fund,
           arg_min(number, age) FILTER (series_id = 'DGS2' AND number IS NOT NULL) AS treasury_2y,
           arg_min(number, age) FILTER (series_id = 'DGS5' AND number IS NOT NULL) AS treasury_5y,
           arg_min(number, age) FILTER (series_id = 'DGS10' AND number IS NOT NULL) AS treasury_10y
    FROM recent
    GROUP BY day
)
SELECT day AS date, vix, treasury_2y, treasury_5y, treasury_10y, treasury_10y - treasury_2y AS yield_curve_slope,
       (fund - 20) * 5 + 90 AS dollar_index, if(calls_volume > 0, puts_volume / calls_volume, NULL) AS put_call_ratio,
       CASE WHEN vix > 25 OR yield_curve_slope < -0.5 THEN 'Risk-Off' WHEN vix < 15 THEN 'Risk-On'
            ELSE 'Neutral' END AS market_regime
FROM wide ASOF LEFT JOIN (FROM options_features WHERE ticker = 'SPY') market ON day >= market.date
