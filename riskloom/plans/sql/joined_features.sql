-- All features of the rows in "technical", which the including statement defines along with "market".
SELECT ticker, date, rsi_14, macd, macd_signal, macd_diff, bb_position, atr, volatility_20d, returns_1d, returns_5d,
       sentiment_score, num_articles::DOUBLE AS num_articles, sentiment_confidence,
       bullish_articles::DOUBLE AS bullish_articles, bearish_articles::DOUBLE AS bearish_articles,
       vix, treasury_2y, treasury_10y, yield_curve_slope, dollar_index,
       market.put_call_ratio AS market_put_call_ratio, market_regime_encoded,
       gamma_exposure, iv_rank, options_features.put_call_ratio AS option_put_call_ratio, put_skew,
       (CASE gamma_signal WHEN 'Bullish' THEN 1 WHEN 'Neutral' THEN 0 WHEN 'Bearish' THEN -1 END)::DOUBLE
           AS gamma_signal_encoded
FROM technical
LEFT JOIN sentiment_features USING (ticker, date)
LEFT JOIN market USING (date)
LEFT JOIN options_features USING (ticker, date)
