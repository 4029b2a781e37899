WITH s AS ({fct_grid_strain}), d AS ({fct_demand_weather}), h AS ({fct_meter_health})
SELECT 'stg_grid_conditions' AS model, 'ts' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS null_rows FROM grid_conditions
UNION ALL SELECT 'stg_grid_conditions', 'region', count(*) FILTER (WHERE region IS NULL) FROM grid_conditions
UNION ALL SELECT 'stg_weather', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM weather
UNION ALL SELECT 'stg_weather', 'city', count(*) FILTER (WHERE city IS NULL) FROM weather
UNION ALL SELECT 'stg_meter_telemetry', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM meter_telemetry
UNION ALL SELECT 'stg_meter_telemetry', 'meter_id', count(*) FILTER (WHERE meter_id IS NULL) FROM meter_telemetry
UNION ALL SELECT 'stg_meter_events', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM meter_events
UNION ALL SELECT 'stg_meter_events', 'meter_id', count(*) FILTER (WHERE meter_id IS NULL) FROM meter_events
UNION ALL SELECT 'stg_meter_events', 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM meter_events
UNION ALL SELECT 'fct_grid_strain', 'bucket', count(*) FILTER (WHERE bucket IS NULL) FROM s
UNION ALL SELECT 'fct_grid_strain', 'strain_level', count(*) FILTER (WHERE strain_level IS NULL) FROM s
UNION ALL SELECT 'fct_demand_weather', 'hour', count(*) FILTER (WHERE hour IS NULL) FROM d
UNION ALL SELECT 'fct_demand_weather', 'city', count(*) FILTER (WHERE city IS NULL) FROM d
UNION ALL SELECT 'fct_demand_weather', 'demand_weather_id', count(*) FILTER (WHERE demand_weather_id IS NULL) FROM d
UNION ALL SELECT 'fct_meter_health', 'meter_id', count(*) FILTER (WHERE meter_id IS NULL) FROM h
