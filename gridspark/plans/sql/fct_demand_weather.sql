-- Hourly demand per city against temperature, joining every reading to every
-- weather row of its city and hour before averaging.
WITH t AS (
    SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour, city, power_kw
    FROM meter_telemetry
),
w AS (SELECT make_timestamp(epoch_us(ts)) AS wts, city, temperature_c FROM weather)
SELECT t.hour,
       t.city,
       strftime(t.hour, '%Y-%m-%d %H:%M:%S') || '+00|' || t.city AS demand_weather_id,
       CAST(avg(t.power_kw) AS DOUBLE) AS avg_power_kw,
       CAST(avg(w.temperature_c) AS DOUBLE) AS avg_temp_c
FROM t
LEFT JOIN w ON w.city = t.city AND w.wts >= t.hour AND w.wts < t.hour + INTERVAL 1 HOUR
GROUP BY t.hour, t.city
