-- The 23 checks counted directly from the check statements.
WITH nn AS ({check_required_columns}),
uq AS ({check_mart_keys_unique}),
ev AS ({check_event_types}),
r AS (
    SELECT model, column_name, 'not_null' AS test, null_rows AS failures FROM nn
    UNION ALL
    SELECT k.model, k.column_name, 'unique', (SELECT count(*) FROM uq WHERE uq.model = k.model AND uq.column_name = k.column_name)
    FROM (VALUES ('fct_grid_strain', 'bucket'), ('fct_demand_weather', 'demand_weather_id'),
                 ('fct_meter_health', 'meter_id')) k(model, column_name)
    UNION ALL
    SELECT k.model, k.column_name, 'accepted_values', (SELECT count(*) FROM ev WHERE ev.model = k.model)
    FROM (VALUES ('stg_meter_events', 'event_type'), ('fct_grid_strain', 'strain_level')) k(model, column_name)
    UNION ALL SELECT 'stg_grid_conditions', '', 'strain_ratio_bounds', (SELECT count(*) FROM ({check_strain_ratio_bounds}))
    UNION ALL SELECT 'stg_grid_conditions', '', 'no_grid_gaps', (SELECT count(*) FROM ({check_grid_gaps}))
    UNION ALL SELECT 'stg_meter_telemetry', '', 'no_telemetry_from_offline_meters', (SELECT count(*) FROM ({check_offline_telemetry}))
)
SELECT model, column_name, test, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN test = 'no_grid_gaps' THEN 'warn' ELSE 'error' END AS status
FROM r
