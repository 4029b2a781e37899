WITH latest AS (SELECT city, arg_max(temperature_c, ts) AS t FROM weather GROUP BY city)
SELECT make_timestamp(epoch_us(m.ts)) AS ts, m.meter_id, m.city, m.power_kw, m.voltage_v,
       coalesce(CAST(l.t AS DOUBLE), 30.0) AS temp_c
FROM meter_telemetry m LEFT JOIN latest l ON l.city = m.city
