WITH f AS (SELECT DISTINCT meter_id, ts FROM meter_events WHERE event_type = 'fault'),
r AS (SELECT meter_id, ts, voltage_v, voltage_v < 228 OR voltage_v > 252 AS outside FROM meter_telemetry WHERE voltage_v IS NOT NULL)
SELECT f.meter_id, make_timestamp(epoch_us(f.ts)) AS fault_ts, count(r.ts) AS readings,
       count(r.ts) FILTER (outside) AS excursions,
       first(voltage_v ORDER BY abs(voltage_v - 240) DESC, voltage_v) FILTER (outside) AS worst_v
FROM f LEFT JOIN r ON r.meter_id = f.meter_id AND r.ts BETWEEN f.ts - INTERVAL 5 MINUTE AND f.ts + INTERVAL 5 MINUTE
GROUP BY f.meter_id, f.ts
