-- uses: scored_news
SELECT ticker, date, count(*) AS num_articles, avg(score) AS daily_sentiment, avg(confidence) AS avg_confidence,
       count(*) FILTER (score > 0.2) AS bullish_count, count(*) FILTER (score < -0.2) AS bearish_count,
       count(*) FILTER (score BETWEEN -0.2 AND 0.2) AS neutral_count
FROM scored_news
GROUP BY ticker, date
