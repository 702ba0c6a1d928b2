-- uses: training_cells
WITH spread AS (
    SELECT feature_name, var_samp(cell) AS variance FROM training_cells GROUP BY feature_name HAVING count(*) > 1
)
SELECT *, (row_number() OVER (ORDER BY variance DESC, feature_name))::INT AS rank FROM spread QUALIFY rank <= 10
