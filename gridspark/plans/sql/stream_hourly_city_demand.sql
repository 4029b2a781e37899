SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour, city, count(*) AS readings,
       CAST(avg(power_kw) AS DOUBLE) AS avg_power_kw
FROM meter_telemetry GROUP BY 1, 2
