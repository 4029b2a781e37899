-- The gated build: a failed error-level check withholds its own mart, and a
-- staging check withholds every mart that reads all the staging models the
-- check reads.
WITH q AS ({quality_report}),
errors AS (SELECT model || '.' || column_name || '.' || test AS label, model, test FROM q WHERE status = 'error'),
reads AS (
    SELECT label, CASE WHEN test IN ('strain_ratio_bounds', 'no_grid_gaps') THEN ['stg_grid_conditions']
                       WHEN test = 'no_telemetry_from_offline_meters' THEN ['stg_meter_telemetry', 'stg_meter_events']
                       ELSE [model] END AS needs, model
    FROM errors
),
inputs(mart, models) AS (VALUES
    ('fct_grid_strain', ['stg_grid_conditions', 'stg_weather']),
    ('fct_demand_weather', ['stg_meter_telemetry', 'stg_weather']),
    ('fct_meter_health', ['stg_meter_telemetry', 'stg_meter_events'])),
blocks AS (
    SELECT i.mart, r.label FROM inputs i JOIN reads r
      ON r.model = i.mart OR (r.model LIKE 'stg_%' AND list_has_all(i.models, r.needs))
),
counts AS (
    SELECT 'fct_grid_strain' AS mart, (SELECT count(*) FROM ({fct_grid_strain})) AS rows
    UNION ALL SELECT 'fct_demand_weather', (SELECT count(*) FROM ({fct_demand_weather}))
    UNION ALL SELECT 'fct_meter_health', (SELECT count(*) FROM ({fct_meter_health}))
)
SELECT c.mart, c.rows, count(b.label) = 0 AS published,
       coalesce(string_agg(b.label, ',' ORDER BY b.label), '') AS withheld_by
FROM counts c LEFT JOIN blocks b ON b.mart = c.mart
GROUP BY c.mart, c.rows
