SELECT 'meter_telemetry' AS target, count(*) AS rows FROM meter_telemetry
UNION ALL SELECT 'meter_events', count(*) FROM meter_events
