WITH p AS ({outage_pairs})
SELECT CAST(offline_ts AS DATE) AS day, count(*) AS outages, count(recovered_ts) AS recovered,
       count(*) - count(recovered_ts) AS still_open, count(DISTINCT meter_id) AS meters,
       coalesce(sum(duration_s), 0) AS recovered_seconds, max(duration_s) AS max_duration_s
FROM p GROUP BY 1
