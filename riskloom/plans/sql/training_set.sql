-- uses: labelled_rows
SELECT * EXCLUDE (next_day_return) FROM labelled_rows
