SELECT (row_number() OVER (ORDER BY published_at DESC NULLS FIRST, id))::INT AS position,
       id, ticker, title, description, published_at
FROM bronze_news ANTI JOIN silver_news_sentiment ON news_id = id
QUALIFY position <= 50
