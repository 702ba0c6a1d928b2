WITH texts AS (
    SELECT *, if(description <> '', title || '. ' || description, title) AS whole
    FROM bronze_news ANTI JOIN silver_news_sentiment ON news_id = id
)
SELECT id, ticker, published_at, left(whole, 500) AS model_text, coalesce(length(whole) > 500, false) AS truncated
FROM texts
