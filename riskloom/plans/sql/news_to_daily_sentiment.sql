-- uses: publish_news_events
WITH accepted AS (
    SELECT ticker, title, description, url, TRY_CAST(published_at[:19] AS TIMESTAMP) AS written_at
    FROM publish_news_events ANTI JOIN bronze_news USING (url)
    WHERE length(ticker) <= 10 AND length(url) <= 500 AND coalesce(length(source), 0) <= 100 AND length(author) <= 200
      AND (published_at IS NULL OR written_at IS NOT NULL AND regexp_full_match(
          published_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'))
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY ingested_at, response_id, position) = 1
),
articles AS (
    SELECT 'stored ' || id AS key, id, ticker, title, description, published_at FROM bronze_news
    UNION ALL
    SELECT 'new ' || url, NULL, ticker, title, description, written_at FROM accepted
),
scored_news AS (
    SELECT ticker, published_at::DATE AS date, coalesce(old.sentiment_score, fresh.sentiment_score) AS score,
           coalesce(old.confidence, fresh.confidence) AS confidence
    FROM articles LEFT JOIN silver_news_sentiment old ON news_id = id LEFT JOIN (${word_scores}) fresh USING (key)
    WHERE ticker IS NOT NULL AND published_at IS NOT NULL AND score IS NOT NULL
)
${daily_sentiment}
