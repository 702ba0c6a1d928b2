-- uses: scored_news, clean_bars
SELECT b.ticker, b.date, count(score) AS num_articles, avg(score) AS weekly_sentiment,
       count(*) FILTER (score > 0.2) AS bullish_count, count(*) FILTER (score < -0.2) AS bearish_count
FROM clean_bars b LEFT JOIN scored_news n ON n.ticker = b.ticker AND n.date BETWEEN b.date - 6 AND b.date
GROUP BY b.ticker, b.date
