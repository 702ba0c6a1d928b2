SELECT count(*) AS total_analyzed, avg(sentiment_score) AS avg_sentiment, min(sentiment_score) AS min_sentiment,
       max(sentiment_score) AS max_sentiment, avg(confidence) AS avg_confidence
FROM silver_news_sentiment
HAVING count(*) > 0
