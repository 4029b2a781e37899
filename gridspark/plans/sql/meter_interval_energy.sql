WITH clean AS (
  SELECT meter_id, epoch_us(ts) AS t, power_kw::DOUBLE AS kw FROM meter_telemetry
  QUALIFY row_number() OVER (PARTITION BY meter_id, ts
                             ORDER BY ingested_at NULLS LAST, power_kw, voltage_v NULLS LAST, city) = 1),
line AS (
  SELECT meter_id, lag(t) OVER w AS t0, t AS t1, lag(kw) OVER w AS kw0, kw AS kw1
  FROM clean WINDOW w AS (PARTITION BY meter_id ORDER BY t)),
part AS (
  SELECT *, s AS start_us, greatest(t0, s) AS a, least(t1, s + 900000000) AS b
  FROM (SELECT *, unnest(range(t0 - t0 % 900000000, t1, 900000000)) AS s FROM line WHERE t1 - t0 <= 60000000))
SELECT meter_id, make_timestamp(start_us) AS interval_start, sum(b - a) / 1e6 AS covered_s,
       sum((b - a) * (kw0 + (kw1 - kw0) * ((a + b) / 2 - t0) / (t1 - t0))) / 3.6e9 AS energy_kwh
FROM part GROUP BY meter_id, start_us
