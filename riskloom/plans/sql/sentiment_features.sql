-- uses: scored_news
SELECT ticker, date, avg(score) AS sentiment_score, count(*) AS num_articles, avg(confidence) AS sentiment_confidence,
       count(*) FILTER (score > 0) AS bullish_articles, count(*) FILTER (score < 0) AS bearish_articles
FROM scored_news
GROUP BY ticker, date
