-- uses: clean_bars, clean_downloads
WITH latest AS (FROM clean_downloads QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, date))
SELECT ticker, date, b.close AS stored_close, d.close AS latest_close,
       d.close / nullif(b.close, 0) - 1 AS relative_change, fetched_at
FROM clean_bars b JOIN latest d USING (ticker, date)
WHERE d.close IS NOT NULL AND d.close IS DISTINCT FROM b.close
