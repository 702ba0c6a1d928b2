-- uses: macro_features
WITH lines AS (
    SELECT line_no, string_split(line_text, ',') AS field, TRY_CAST(field[1] AS DATE) AS date,
           [if(isfinite(TRY_CAST(x AS DOUBLE)), TRY_CAST(x AS DOUBLE), NULL) FOR x IN field] AS number
    FROM macro_history
),
history AS (
    SELECT date, 'history' AS origin, number[2] AS vix, number[3] AS treasury_2y, number[4] AS treasury_10y,
           number[5] AS dollar_index, number[6] AS put_call_ratio, field[7] AS market_regime
    FROM lines
    WHERE len(field) = 7 AND date::VARCHAR = field[1]
    QUALIFY line_no = min(line_no) OVER (PARTITION BY date)
)
SELECT date, origin, vix, treasury_2y, treasury_10y, treasury_10y - treasury_2y AS yield_curve_slope,
       dollar_index, put_call_ratio,
       (CASE market_regime WHEN 'Risk-On' THEN 1 WHEN 'Neutral' THEN 0 ELSE -1 END)::DOUBLE AS market_regime_encoded
FROM (FROM history UNION ALL BY NAME SELECT *, 'silver' AS origin FROM macro_features ANTI JOIN history USING (date))
