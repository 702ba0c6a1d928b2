-- uses: latest_contracts, clean_bars
WITH kept AS MATERIALIZED (
    SELECT ticker, date, side, strike, close, coalesce(open_interest, 0) AS held,
           iv * sqrt(greatest(expiration - date, 1) / 365) AS u
    FROM latest_contracts JOIN clean_bars USING (ticker, date)
    WHERE side IN ('call', 'put') AND expiration >= date AND close > 0 AND isfinite(strike) AND strike > 0 AND iv > 0
),
valued AS (
    SELECT *, ln(close / strike) / u + u / 2 AS d,
           if(abs(d) > 10, 0, exp(-d * d / 2) / sqrt(2 * pi()) / (close * u)) * held * close * close AS exposure
    FROM kept
)
SELECT ticker, date, count(*) AS num_contracts,
       coalesce(sum(exposure) FILTER (side = 'call'), 0) AS call_exposure,
       coalesce(sum(exposure) FILTER (side = 'put'), 0) AS put_exposure,
       call_exposure - put_exposure AS net_exposure
FROM valued
GROUP BY ticker, date
