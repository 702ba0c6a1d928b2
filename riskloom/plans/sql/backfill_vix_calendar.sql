-- uses: revised_observations
WITH days AS (SELECT unnest(generate_series(DATE '2020-07-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS date)
SELECT date, coalesce(number, 18) AS vix, number IS NULL AS is_default
FROM days LEFT JOIN (FROM revised_observations WHERE series_id = '^VIX') USING (date)
WHERE isodow(date) <= 5
