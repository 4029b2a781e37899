WITH m AS (SELECT meter_id, avg(power_kw) AS a, count(*) AS readings FROM meter_telemetry GROUP BY meter_id)
SELECT CAST(row_number() OVER (ORDER BY a DESC, meter_id) AS INTEGER) AS rank, meter_id,
       CAST(a AS DOUBLE) AS avg_power_kw, readings
FROM m ORDER BY a DESC, meter_id LIMIT 20
