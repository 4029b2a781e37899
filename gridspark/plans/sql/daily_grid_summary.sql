WITH s AS ({fct_grid_strain})
SELECT CAST(bucket AS DATE) AS day, count(*) AS buckets,
       count(*) FILTER (WHERE strain_level = 'NORMAL') AS normal,
       count(*) FILTER (WHERE strain_level = 'ELEVATED') AS elevated,
       count(*) FILTER (WHERE strain_level = 'CRITICAL') AS critical,
       max(load_mw) AS peak_load_mw, max(strain_ratio) AS max_strain_ratio,
       avg(statewide_temp_c) AS mean_temp_c
FROM s GROUP BY 1
