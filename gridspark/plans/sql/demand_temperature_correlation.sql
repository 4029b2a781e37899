WITH d AS ({fct_demand_weather})
SELECT city, count(*) AS hours,
       CASE WHEN count(*) >= 2 AND var_pop(avg_power_kw) > 0 AND var_pop(avg_temp_c) > 0
            THEN corr(avg_power_kw, avg_temp_c) END AS corr
FROM d WHERE avg_temp_c IS NOT NULL GROUP BY city
