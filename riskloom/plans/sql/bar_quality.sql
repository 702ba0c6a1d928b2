-- uses: clean_bars
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS island
    FROM clean_bars
)
SELECT ticker, count(*) AS num_bars, count(*) - count(close) AS missing_closes,
       count(*) FILTER (close <= 0) AS nonpositive_closes, count(*) FILTER (high < low) AS inverted_ranges,
       count(*) FILTER (close NOT BETWEEN low AND high) AS closes_outside_range, max(run)::INT AS longest_flat_run
FROM (SELECT *, count(close) OVER (PARTITION BY ticker, close, island) AS run FROM islands)
GROUP BY ticker
