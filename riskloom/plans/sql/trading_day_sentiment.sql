-- uses: scored_news, clean_bars
SELECT b.ticker, b.date, count(*) AS num_articles, count(*) FILTER (n.date < b.date) AS carried_articles,
       avg(score) AS sentiment_score, avg(confidence) AS sentiment_confidence
FROM scored_news n ASOF JOIN clean_bars b ON n.ticker = b.ticker AND n.date <= b.date
GROUP BY b.ticker, b.date
