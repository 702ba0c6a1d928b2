-- uses: backfill_five_years, clean_bars, sentiment_features, merge_macro_history, options_features
WITH series AS (
    SELECT ticker, date, high, low, close FROM backfill_five_years
    UNION ALL
    SELECT ticker, date, high, low, close FROM clean_bars ANTI JOIN backfill_five_years USING (ticker, date)
),
technical AS (${series_indicators}),
market AS (FROM merge_macro_history)
${joined_features}
