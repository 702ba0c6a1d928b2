-- uses: ingested_bars
WITH series AS (FROM ingested_bars),
marked AS (
    SELECT ticker, date, if(is_new, 'inserted', 'replaced') AS action
    FROM series
    WINDOW own AS (PARTITION BY ticker)
    QUALIFY date >= min(date) FILTER (is_new) OVER own
         OR (count(*) OVER own >= 14 AND count(*) FILTER (NOT is_new) OVER own < 14)
)
SELECT * FROM marked JOIN (${series_indicators}) USING (ticker, date)
