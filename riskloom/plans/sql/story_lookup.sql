-- uses: daily_sentiment, macro_features
WITH asked AS (
    SELECT DISTINCT article.url FROM (SELECT unnest(articles) AS article FROM news_responses WHERE status = 'ok')
    WHERE article.url <> ''
),
found AS (
    SELECT url, id AS news_id, ticker, published_at::DATE AS date,
           (SELECT max(macro.date) FROM macro_features macro WHERE macro.date <= published_at::DATE) AS macro_date
    FROM asked LEFT JOIN bronze_news USING (url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY id) = 1
)
SELECT url, news_id, ticker, found.date, sentiment_score, num_articles, day.daily_sentiment, macro_date,
       put_call_ratio, market_regime
FROM found
LEFT JOIN silver_news_sentiment USING (news_id)
LEFT JOIN daily_sentiment AS day USING (ticker, date)
LEFT JOIN macro_features macro ON macro.date = macro_date
