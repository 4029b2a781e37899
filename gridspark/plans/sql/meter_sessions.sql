WITH d AS (SELECT meter_id, ts, count(*) AS n FROM meter_telemetry GROUP BY meter_id, ts),
l AS (SELECT *, lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS prev FROM d),
m AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 60000000 THEN 1 ELSE 0 END AS st FROM l),
s AS (SELECT *, sum(st) OVER (PARTITION BY meter_id ORDER BY ts) AS sid FROM m)
SELECT meter_id, make_timestamp(epoch_us(min(ts))) AS session_start,
       make_timestamp(epoch_us(max(ts))) AS session_end, sum(n) AS readings
FROM s GROUP BY meter_id, sid
