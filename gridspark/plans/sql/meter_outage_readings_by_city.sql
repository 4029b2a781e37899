SELECT city, CAST(ts AS DATE) AS day, count(*) AS readings, count(DISTINCT meter_id) AS meters
FROM meter_telemetry t
WHERE EXISTS (SELECT 1 FROM ({outage_spans}) o
              WHERE o.meter_id = t.meter_id AND t.ts > o.went AND (o.back IS NULL OR t.ts < o.back))
GROUP BY 1, 2
