WITH r AS ({resample_load_5min})
SELECT CAST(bucket AS DATE) AS day, max(load_mw) AS peak_load_mw, max(load_mw) * 1.15 AS capacity_mw
FROM r WHERE load_mw IS NOT NULL GROUP BY 1
