SELECT DISTINCT ticker, date,
       if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close,
       TRY_CAST(trunc(volume) AS BIGINT) AS volume, fetched_at
FROM price_downloads
