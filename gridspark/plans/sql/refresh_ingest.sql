SELECT 'grid_conditions' AS target, (SELECT count(*) FROM ({ingest_grid})) AS rows_written
UNION ALL
SELECT 'weather', (SELECT count(*) FROM ({ingest_weather}))
