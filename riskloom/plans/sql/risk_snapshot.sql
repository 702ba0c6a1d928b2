-- uses: technical_indicators, daily_sentiment, options_features, macro_features
WITH bar AS (SELECT DISTINCT ON (ticker) * FROM technical_indicators WHERE date <= '2025-06-30' ORDER BY date DESC),
news AS (SELECT DISTINCT ON (ticker) * FROM daily_sentiment WHERE date <= '2025-06-30' ORDER BY date DESC),
chain AS (SELECT DISTINCT ON (ticker) * FROM options_features WHERE date <= '2025-06-30' ORDER BY date DESC)
SELECT ticker, bar.date AS bar_date, rsi_14, volatility_20d, atr,
       news.date AS news_date, news.daily_sentiment, num_articles,
       chain.date AS options_date, iv_rank, gamma_signal,
       (SELECT arg_max(market_regime, date) FROM macro_features WHERE date <= '2025-06-30') AS market_regime
FROM watchlist LEFT JOIN bar USING (ticker) LEFT JOIN news USING (ticker) LEFT JOIN chain USING (ticker)
