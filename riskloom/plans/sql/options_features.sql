-- uses: options_term_structure
WITH weighted AS (
    SELECT ticker, date, expiration,
           coalesce(sum(CASE side WHEN 'call' THEN volume * iv WHEN 'put' THEN -volume * iv END), 0) AS net
    FROM latest_contracts
    GROUP BY ticker, date, expiration
)
SELECT ticker, date,
       if(puts_volume + calls_volume > 0, net / (puts_volume + calls_volume), 0) AS gamma_exposure,
       CASE WHEN gamma_exposure > 0.5 THEN 'Extreme Long' WHEN gamma_exposure > 0.1 THEN 'Long'
            WHEN gamma_exposure < -0.5 THEN 'Extreme Short' WHEN gamma_exposure < -0.1 THEN 'Short'
            ELSE 'Neutral' END AS gamma_level,
       CASE WHEN call_iv < 0.08 THEN 0 WHEN call_iv > 0.4 THEN 100 ELSE 100 * (call_iv - 0.08) / 0.32 END AS iv_rank,
       iv_rank AS iv_percentile, puts_volume, calls_volume, put_call_ratio, put_skew,
       CASE WHEN gamma_exposure > 0.1 AND put_call_ratio < 0.9 THEN 'Bullish'
            WHEN gamma_exposure < -0.1 AND put_call_ratio > 1.1 THEN 'Bearish'
            ELSE 'Neutral' END AS gamma_signal
FROM options_term_structure JOIN weighted USING (ticker, date, expiration)
WHERE expiry_no = 1
