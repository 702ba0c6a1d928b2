SELECT ticker, published_at::DATE AS date, sentiment_score AS score, confidence
FROM bronze_news JOIN silver_news_sentiment ON news_id = id
WHERE ticker IS NOT NULL AND published_at IS NOT NULL
