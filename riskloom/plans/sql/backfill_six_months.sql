-- uses: backfill_five_years
SELECT * EXCLUDE (open) FROM backfill_five_years WHERE date >= DATE '2025-06-30' - 180
