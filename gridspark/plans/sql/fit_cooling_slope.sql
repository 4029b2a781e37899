WITH d AS (SELECT city, avg_power_kw AS y, greatest(0, avg_temp_c - 24) AS x
           FROM ({fct_demand_weather}) WHERE avg_temp_c IS NOT NULL)
SELECT city, count(*) AS hours,
       CASE WHEN max(x) > min(x) THEN regr_intercept(y, x) ELSE avg(y) END AS base_kw,
       CASE WHEN max(x) > min(x) THEN regr_slope(y, x) END AS slope_kw_per_c
FROM d GROUP BY city
