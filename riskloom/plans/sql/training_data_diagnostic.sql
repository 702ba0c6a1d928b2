-- uses: training_cells
SELECT count(*) AS num_rows, 26 AS num_features,
       (SELECT count(*) FROM training_cells WHERE cell IS NULL OR isnan(cell)) AS nan_count,
       (SELECT count(*) FROM training_cells WHERE isinf(cell)) AS inf_count,
       (SELECT min(cell) FROM training_cells) AS feature_min,
       (SELECT max(cell) FROM training_cells) AS feature_max,
       count(*) FILTER (var_95 IS NULL OR isnan(var_95)) AS label_nan_count,
       count(*) FILTER (isinf(var_95)) AS label_inf_count,
       min(var_95) AS label_min, max(var_95) AS label_max, avg(var_95) AS label_mean, stddev_samp(var_95) AS label_std,
       (
           SELECT coalesce(list(feature_name ORDER BY feature_name), [])
           FROM (SELECT feature_name FROM training_cells GROUP BY feature_name HAVING stddev_samp(cell) > 100)
       ) AS suspicious_features
FROM training_set
