-- uses: clean_bars
WITH series AS (FROM clean_bars)
SELECT * FROM (${series_indicators})
