SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour, city,
       count(DISTINCT meter_id) AS meters, count(*) AS readings
FROM meter_telemetry GROUP BY 1, 2
