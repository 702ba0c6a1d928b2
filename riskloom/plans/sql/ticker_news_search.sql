WITH mentions AS (
    SELECT DISTINCT article_id,
           upper(unnest(regexp_extract_all(concat_ws(' ', title, description), '[A-Za-z0-9]+'))) AS token
    FROM article_archive
    WHERE language = 'en' AND published_at::DATE BETWEEN '2025-06-23' AND '2025-06-30'
)
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY published_at DESC, article_id))::INT AS position,
       article_id, title, url, published_at, count(*) OVER (PARTITION BY ticker) AS total_results
FROM watchlist
JOIN mentions ON token = upper(ticker) AND strlen(ticker) = length(ticker)
JOIN article_archive USING (article_id)
QUALIFY position <= 50
