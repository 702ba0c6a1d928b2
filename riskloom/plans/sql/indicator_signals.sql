-- uses: technical_indicators
WITH watched AS (
    SELECT ticker, date, 'overbought' AS signal, rsi_14 AS indicator_value, rsi_14 - 70 AS excess
    FROM technical_indicators
    UNION ALL SELECT ticker, date, 'oversold', rsi_14, 30 - rsi_14 FROM technical_indicators
    UNION ALL SELECT ticker, date, 'macd_bullish', macd_diff, macd_diff FROM technical_indicators
    UNION ALL SELECT ticker, date, 'macd_bearish', macd_diff, -macd_diff FROM technical_indicators
    UNION ALL SELECT ticker, date, 'above_band', bb_position, bb_position - 1 FROM technical_indicators
    UNION ALL SELECT ticker, date, 'below_band', bb_position, -bb_position FROM technical_indicators
)
SELECT ticker, date, signal, indicator_value
FROM watched
QUALIFY excess > 1e-9 AND lag(excess) OVER (PARTITION BY ticker, signal ORDER BY date) <= 1e-9
