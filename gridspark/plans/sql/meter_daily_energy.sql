SELECT meter_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, count(*) AS readings,
       CAST(sum(power_kw) AS DOUBLE) * 5 / 3600 AS energy_kwh
FROM meter_telemetry GROUP BY 1, 2
