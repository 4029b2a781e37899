WITH grid AS (SELECT make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(coalesce(ingested_at, ts)))::DATE AS batch_day
              FROM grid_conditions),
readings AS (SELECT make_timestamp(epoch_us(ts)) AS ts, city, make_timestamp(epoch_us(coalesce(ingested_at, ts)))::DATE AS batch_day
             FROM meter_telemetry),
warm AS (SELECT make_timestamp(epoch_us(ts)) AS ts, city, make_timestamp(epoch_us(coalesce(ingested_at, ts)))::DATE AS batch_day
         FROM weather WHERE temperature_c IS NOT NULL),
g AS (SELECT 'fct_grid_strain' AS mart, time_bucket(INTERVAL 5 MINUTE, ts) AS t, '' AS city, batch_day FROM grid
      UNION SELECT 'fct_demand_weather', date_trunc('hour', ts), city, batch_day FROM readings),
born AS (SELECT mart, t, city, min(batch_day) AS born FROM g GROUP BY ALL),
touched AS (
  SELECT batch_day, mart, t::DATE AS day FROM g
  UNION SELECT w.batch_day, b.mart, b.t::DATE
  FROM born b JOIN warm w ON w.ts >= b.t AND w.ts < b.t + INTERVAL 1 HOUR
    AND (b.mart = 'fct_grid_strain' OR b.city = w.city) AND b.born <= w.batch_day)
SELECT batch_day, mart, day, (SELECT count(*) FROM born b WHERE b.mart = x.mart AND b.t::DATE = x.day AND b.born <= x.batch_day) AS rows
FROM touched x
