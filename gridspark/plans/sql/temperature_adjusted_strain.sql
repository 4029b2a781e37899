WITH s AS (SELECT bucket, strain_ratio, statewide_temp_c AS temp, extract(hour FROM bucket) AS h FROM ({fct_grid_strain})),
usual AS (SELECT h, avg(temp) AS temp, avg(strain_ratio) AS ratio FROM s
          WHERE temp IS NOT NULL AND strain_ratio IS NOT NULL GROUP BY h),
slope AS (SELECT coalesce(sum((s.temp - u.temp) * (s.strain_ratio - u.ratio)) / nullif(sum((s.temp - u.temp) ** 2), 0), 0) AS b
          FROM s JOIN usual u USING (h) WHERE s.strain_ratio IS NOT NULL),
adjusted AS (SELECT bucket, strain_ratio, strain_ratio - b * (s.temp - u.temp) AS adjusted_ratio
             FROM s LEFT JOIN usual u USING (h), slope)
SELECT *, CASE WHEN adjusted_ratio >= 0.9 THEN 'CRITICAL' WHEN adjusted_ratio >= 0.75 THEN 'ELEVATED' ELSE 'NORMAL' END AS adjusted_level
FROM adjusted
