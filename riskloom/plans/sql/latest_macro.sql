-- uses: macro_features
SELECT (row_number() OVER (ORDER BY date DESC))::INT AS position, * FROM macro_features QUALIFY position <= 5
