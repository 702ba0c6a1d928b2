WITH articles AS (SELECT id AS key, title, description FROM bronze_news ANTI JOIN silver_news_sentiment ON news_id = id)
SELECT key AS news_id, * EXCLUDE (key) FROM (${word_scores})
