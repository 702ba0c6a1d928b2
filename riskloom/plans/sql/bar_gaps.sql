-- uses: clean_bars
WITH trading_days AS (SELECT DISTINCT date AS day FROM clean_bars WHERE isodow(date) <= 5),
steps AS (SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM clean_bars)
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days
FROM steps JOIN trading_days ON day > previous AND day < date
GROUP BY ticker, date
