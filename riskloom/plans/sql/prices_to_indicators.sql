-- uses: publish_market_events, clean_bars
WITH arrivals AS (
    SELECT ticker, date::DATE AS date, high, low, close
    FROM publish_market_events
    WHERE length(ticker) <= 10
    QUALIFY ingested_at = min(ingested_at) OVER (PARTITION BY ticker, date)
),
new_bars AS (FROM arrivals ANTI JOIN clean_bars USING (ticker, date)),
series AS (FROM new_bars UNION ALL SELECT ticker, date, high, low, close FROM clean_bars)
SELECT * EXCLUDE (high, low) FROM new_bars JOIN (${series_indicators}) USING (ticker, date)
