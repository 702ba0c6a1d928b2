-- uses: backfill_five_years, technical_indicators
SELECT ticker, date, 'history' AS origin, close, high, low, volume, open FROM backfill_five_years
UNION ALL BY NAME
SELECT * EXCLUDE (bb_high, bb_mid, bb_low), 'silver' AS origin
FROM technical_indicators ANTI JOIN backfill_five_years USING (ticker, date)
