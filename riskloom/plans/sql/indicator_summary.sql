-- uses: technical_indicators
SELECT ticker, count(*) AS num_records, round(avg(rsi_14), 2) AS avg_rsi, round(avg(volatility_20d), 4) AS avg_vol,
       round(avg(atr), 2) AS avg_atr, round(avg(returns_1d), 4) AS avg_return
FROM technical_indicators
GROUP BY ticker
