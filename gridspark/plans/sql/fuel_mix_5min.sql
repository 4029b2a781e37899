-- The test tables' fuel feed names its columns Wind and Solar.
WITH b AS (SELECT epoch_us("Time") - epoch_us("Time") % 300000000 AS us, "Wind", "Solar" FROM fuel_feed),
grid AS (SELECT unnest(range((SELECT min(us) FROM b), (SELECT max(us) FROM b) + 1, 300000000)) AS us)
SELECT make_timestamp(grid.us) AS bucket, avg(b."Wind") AS wind_mw, avg(b."Solar") AS solar_mw
FROM grid LEFT JOIN b USING (us) GROUP BY grid.us
