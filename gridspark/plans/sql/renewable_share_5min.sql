SELECT region, make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS bucket, count(*) AS rows,
       CAST(avg(wind_mw + solar_mw) AS DOUBLE) AS renewable_mw,
       CAST(sum(wind_mw + solar_mw) AS DOUBLE)
         / CAST(sum(CASE WHEN wind_mw IS NOT NULL AND solar_mw IS NOT NULL THEN load_mw END) AS DOUBLE) AS share
FROM grid_conditions GROUP BY 1, 2
