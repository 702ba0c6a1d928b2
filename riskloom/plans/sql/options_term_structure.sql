-- uses: latest_contracts
SELECT ticker, date, expiration,
       (row_number() OVER (PARTITION BY ticker, date ORDER BY expiration))::INT AS expiry_no,
       (expiration - date)::INT AS days_to_expiry,
       coalesce(sum(volume) FILTER (side = 'put'), 0)::BIGINT AS puts_volume,
       coalesce(sum(volume) FILTER (side = 'call'), 0)::BIGINT AS calls_volume,
       coalesce(puts_volume / nullif(calls_volume, 0), 0) AS put_call_ratio,
       if(count(*) FILTER (side = 'put') = 0, 0, avg(iv) FILTER (side = 'put')) AS put_iv,
       if(count(*) FILTER (side = 'call') = 0, 0, avg(iv) FILTER (side = 'call')) AS call_iv,
       put_iv - call_iv AS put_skew
FROM latest_contracts
GROUP BY ticker, date, expiration
