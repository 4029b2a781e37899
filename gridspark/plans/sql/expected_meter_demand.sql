WITH latest AS (
    SELECT city, arg_max(temperature_c, ts) AS t FROM weather GROUP BY city
),
s AS (
    SELECT m.ts, m.meter_id, m.city, CAST(m.power_kw AS DOUBLE) AS power_kw,
           coalesce(CAST(l.t AS DOUBLE), 30.0) AS temp_c
    FROM meter_telemetry m LEFT JOIN latest l ON l.city = m.city
)
SELECT make_timestamp(epoch_us(ts)) AS ts, meter_id, city, power_kw, temp_c,
       0.82 + 0.325 * greatest(0, temp_c - 24) AS expected_kw,
       power_kw - (0.82 + 0.325 * greatest(0, temp_c - 24)) AS excess_kw
FROM s
