WITH c AS (
    SELECT 'grid_conditions' AS table_name, 'ts' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS null_rows FROM grid_conditions
    UNION ALL SELECT 'grid_conditions', 'region', count(*) FILTER (WHERE region IS NULL) FROM grid_conditions
    UNION ALL SELECT 'grid_conditions', 'load_mw', count(*) FILTER (WHERE load_mw IS NULL) FROM grid_conditions
    UNION ALL SELECT 'weather', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM weather
    UNION ALL SELECT 'weather', 'city', count(*) FILTER (WHERE city IS NULL) FROM weather
    UNION ALL SELECT 'meter_telemetry', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM meter_telemetry
    UNION ALL SELECT 'meter_telemetry', 'meter_id', count(*) FILTER (WHERE meter_id IS NULL) FROM meter_telemetry
    UNION ALL SELECT 'meter_telemetry', 'city', count(*) FILTER (WHERE city IS NULL) FROM meter_telemetry
    UNION ALL SELECT 'meter_telemetry', 'power_kw', count(*) FILTER (WHERE power_kw IS NULL) FROM meter_telemetry
    UNION ALL SELECT 'meter_events', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM meter_events
    UNION ALL SELECT 'meter_events', 'meter_id', count(*) FILTER (WHERE meter_id IS NULL) FROM meter_events
    UNION ALL SELECT 'meter_events', 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM meter_events
)
SELECT table_name, column_name, null_rows,
       max(null_rows) OVER (PARTITION BY table_name) = 0 AS accepted
FROM c
