-- uses: ingested_news
WITH articles AS (SELECT url AS key, * FROM ingested_news WHERE is_new)
SELECT url, ticker, published_at, sentiment_score, confidence, label FROM articles JOIN (${word_scores}) USING (key)
