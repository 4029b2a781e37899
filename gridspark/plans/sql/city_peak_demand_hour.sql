WITH d AS ({fct_demand_weather}),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY avg_power_kw DESC, hour) AS rn FROM d)
SELECT city, hour, avg_power_kw, avg_temp_c FROM r WHERE rn = 1
