-- New ERCOT rows from the feeds: capacity from each day's resampled peak,
-- matched buckets within 24 hours of the newest, stored at six decimals.
WITH l AS ({resample_load_5min}),
f AS ({fuel_mix_5min}),
cap AS (SELECT CAST(bucket AS DATE) AS day, max(load_mw) * 1.15 AS capacity_mw
        FROM l WHERE load_mw IS NOT NULL GROUP BY 1),
m AS (SELECT l.bucket, l.load_mw, f.wind_mw, f.solar_mw FROM l JOIN f USING (bucket)),
c AS (SELECT * FROM m
      WHERE bucket >= (SELECT max(bucket) FROM m) - INTERVAL 24 HOUR AND load_mw IS NOT NULL)
SELECT c.bucket AS ts, 'ERCOT' AS region, round(c.load_mw, 6) AS load_mw,
       round(cap.capacity_mw, 6) AS capacity_mw, round(c.wind_mw, 6) AS wind_mw,
       round(c.solar_mw, 6) AS solar_mw
FROM c LEFT JOIN cap ON cap.day = CAST(c.bucket AS DATE)
WHERE NOT EXISTS (SELECT 1 FROM grid_conditions g
                  WHERE g.region = 'ERCOT' AND make_timestamp(epoch_us(g.ts)) = c.bucket)
