SELECT DISTINCT *
FROM option_chains
QUALIFY rank() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, expiration) = 1
