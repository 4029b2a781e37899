SELECT 'fct_grid_strain' AS model, 'bucket' AS column_name, strftime(bucket, '%Y-%m-%d %H:%M:%S') AS value,
       count(*) AS occurrences
FROM ({fct_grid_strain}) WHERE bucket IS NOT NULL GROUP BY bucket HAVING count(*) > 1
UNION ALL
SELECT 'fct_demand_weather', 'demand_weather_id', demand_weather_id, count(*)
FROM ({fct_demand_weather}) WHERE demand_weather_id IS NOT NULL GROUP BY demand_weather_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_meter_health', 'meter_id', meter_id, count(*)
FROM ({fct_meter_health}) WHERE meter_id IS NOT NULL GROUP BY meter_id HAVING count(*) > 1
