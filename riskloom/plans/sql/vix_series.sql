-- uses: revised_observations
SELECT date, number AS vix, min(number) OVER () AS period_low, max(number) OVER () AS period_high
FROM revised_observations
WHERE series_id = '^VIX' AND date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
