SELECT 'stg_meter_events' AS model, event_type AS value, count(*) AS occurrences
FROM meter_events WHERE event_type NOT IN ('online', 'offline', 'fault') GROUP BY event_type
UNION ALL
SELECT 'fct_grid_strain', strain_level, count(*) FROM ({fct_grid_strain})
WHERE strain_level NOT IN ('NORMAL', 'ELEVATED', 'CRITICAL') GROUP BY strain_level
