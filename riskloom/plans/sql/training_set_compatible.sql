-- uses: merge_technical_history, sentiment_features, merge_macro_history, options_features
WITH technical AS (FROM merge_technical_history),
market AS (
    SELECT * REPLACE (
        if(origin = 'silver', yield_curve_slope, NULL) AS yield_curve_slope,
        if(origin = 'silver', market_regime_encoded, NULL) AS market_regime_encoded
    )
    FROM merge_macro_history
),
carried AS (
    SELECT ticker, date, last_value(COLUMNS(* EXCLUDE (ticker, date)) IGNORE NULLS) OVER (ORDER BY ticker, date)
    FROM (${joined_features})
),
filled AS (
    SELECT ticker, date,
           last_value(COLUMNS(* EXCLUDE (ticker, date)) IGNORE NULLS) OVER (ORDER BY ticker DESC, date DESC)
    FROM carried
),
ahead AS (SELECT *, lead(returns_1d) OVER (PARTITION BY ticker ORDER BY date) AS next_day_return FROM filled),
clamped AS (
    SELECT ticker, date, greatest(-10, least(10, coalesce(COLUMNS(* EXCLUDE (ticker, date)), 0)))
    FROM ahead
    WHERE next_day_return IS NOT NULL
)
SELECT *, abs(next_day_return) * sqrt(252) AS realized_vol, -1.645 * realized_vol AS var_95 FROM clamped
