-- uses: publish_news_events
WITH stories AS (
    SELECT url, first(ticker ORDER BY ingested_at, response_id) AS first_ticker, min(ingested_at) AS first_seen,
           list(DISTINCT ticker ORDER BY ticker) AS tickers, count(*) AS sightings
    FROM publish_news_events
    GROUP BY url
)
SELECT url, first_ticker, first_seen, [t FOR t IN tickers IF t <> first_ticker] AS other_tickers, sightings
FROM stories
WHERE len(tickers) > 1
