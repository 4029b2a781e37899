WITH s AS (SELECT meter_id, avg(power_kw) AS m, stddev_pop(CAST(power_kw AS DOUBLE)) AS sd
           FROM meter_telemetry GROUP BY meter_id)
SELECT make_timestamp(epoch_us(t.ts)) AS ts, t.meter_id, CAST(t.power_kw AS DOUBLE) AS power_kw,
       CAST(s.m AS DOUBLE) AS meter_mean, s.sd AS meter_sd,
       (CAST(t.power_kw AS DOUBLE) - s.m) / s.sd AS z
FROM meter_telemetry t JOIN s USING (meter_id)
WHERE s.sd > 0 AND abs(CAST(t.power_kw AS DOUBLE) - s.m) > 4 * s.sd
