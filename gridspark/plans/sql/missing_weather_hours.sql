WITH t AS (
    SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour, city, count(*) AS readings
    FROM meter_telemetry WHERE city IN (SELECT city FROM cities) GROUP BY 1, 2
)
SELECT hour, city, readings FROM t
WHERE NOT EXISTS (
    SELECT 1 FROM weather w
    WHERE w.city = t.city AND w.temperature_c IS NOT NULL
      AND make_timestamp(epoch_us(w.ts)) >= t.hour
      AND make_timestamp(epoch_us(w.ts)) < t.hour + INTERVAL 1 HOUR)
