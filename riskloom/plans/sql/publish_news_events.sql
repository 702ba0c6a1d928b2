WITH fetched AS (
    SELECT response_id, ticker, fetched_at, unnest(articles) AS article, generate_subscripts(articles, 1) AS place
    FROM news_responses
    WHERE status = 'ok'
)
SELECT response_id, place::INT AS position, ticker, article.title, coalesce(article.description, '') AS description,
       article.url, article.published_at, article.source.name AS source,
       coalesce(nullif(article.author, ''), 'Unknown') AS author, fetched_at AS ingested_at
FROM fetched
WHERE article.title <> '' AND article.url <> ''
