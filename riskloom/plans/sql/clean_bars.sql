SELECT id, ticker, date,
       if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close,
       volume, ingested_at
FROM bronze_market_data
WHERE ticker IS NOT NULL AND date IS NOT NULL
