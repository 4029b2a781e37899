WITH d AS (SELECT DISTINCT meter_id, ts FROM meter_telemetry),
g AS (SELECT meter_id, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY meter_id ORDER BY ts)) AS gap FROM d),
r AS (SELECT meter_id, gap, row_number() OVER (PARTITION BY meter_id ORDER BY gap) AS rn,
             count(*) OVER (PARTITION BY meter_id) AS n
      FROM g WHERE gap IS NOT NULL)
SELECT meter_id, count(*) AS intervals, avg(gap) / 1e6 AS mean_interval_s,
       max(CASE WHEN rn = ceil(n / 2.0) THEN gap END) / 1e6 AS median_interval_s,
       max(gap) / 1e6 AS max_interval_s
FROM r GROUP BY meter_id
