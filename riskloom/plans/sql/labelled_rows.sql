-- uses: feature_panel
WITH filled AS (
    SELECT ticker, date,
           last_value(COLUMNS(* EXCLUDE (ticker, date)) IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date)
    FROM feature_panel
),
clamped AS (
    SELECT * REPLACE (
        if(abs(returns_1d) > 10, 10 * sign(returns_1d), returns_1d) AS returns_1d,
        if(abs(returns_5d) > 10, 10 * sign(returns_5d), returns_5d) AS returns_5d,
        if(abs(bb_position) > 10, 10 * sign(bb_position), bb_position) AS bb_position,
        if(abs(market_put_call_ratio) > 10, 10 * sign(market_put_call_ratio), market_put_call_ratio)
            AS market_put_call_ratio,
        if(abs(option_put_call_ratio) > 10, 10 * sign(option_put_call_ratio), option_put_call_ratio)
            AS option_put_call_ratio
    )
    FROM filled
),
ahead AS (SELECT *, lead(returns_1d) OVER (PARTITION BY ticker ORDER BY date) AS next_day_return FROM clamped)
SELECT ticker, date, coalesce(COLUMNS(* EXCLUDE (ticker, date)), 0), -1.645 * abs(next_day_return) * sqrt(252) AS var_95
FROM ahead
WHERE next_day_return IS NOT NULL
