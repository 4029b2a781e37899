SELECT city, CAST(hour(make_timestamp(epoch_us(ts))) AS INTEGER) AS hour_of_day, count(*) AS readings,
       count(DISTINCT meter_id) AS meters, CAST(avg(power_kw) AS DOUBLE) AS avg_power_kw
FROM meter_telemetry GROUP BY 1, 2
