-- Unpacked rows, the earliest fetch (then smaller id) winning per (ts, city),
-- that are not stored yet, at six decimals.
WITH u AS ({unpack_weather_payloads}),
r AS (SELECT *, row_number() OVER (PARTITION BY ts, city ORDER BY fetched_at, payload_id) AS rn
      FROM u WHERE ts IS NOT NULL)
SELECT ts, city, round(temperature_c, 6) AS temperature_c, round(humidity_pct, 6) AS humidity_pct,
       round(wind_speed_kmh, 6) AS wind_speed_kmh
FROM r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM weather w
                             WHERE w.city = r.city AND make_timestamp(epoch_us(w.ts)) = r.ts)
