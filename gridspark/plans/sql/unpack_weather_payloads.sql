-- Documents read with DuckDB's JSON functions; unreadable ones and those
-- missing an array give no rows.
WITH d AS (
    SELECT payload_id, city, fetched_at, try_cast(body AS JSON) AS j FROM weather_payloads
),
a AS (
    SELECT payload_id, city, fetched_at,
           CAST(j -> '$.hourly.time' AS VARCHAR[]) AS t,
           CAST(j -> '$.hourly.temperature_2m' AS DOUBLE[]) AS te,
           CAST(j -> '$.hourly.relative_humidity_2m' AS DOUBLE[]) AS h,
           CAST(j -> '$.hourly.wind_speed_10m' AS DOUBLE[]) AS w
    FROM d WHERE j IS NOT NULL
),
ok AS (SELECT * FROM a WHERE t IS NOT NULL AND te IS NOT NULL AND h IS NOT NULL AND w IS NOT NULL),
p AS (SELECT *, unnest(range(least(len(t), len(te), len(h), len(w)))) AS i FROM ok)
SELECT payload_id, CAST(i AS INTEGER) AS position, city, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       make_timestamp(epoch_us(strptime(t[i + 1], '%Y-%m-%dT%H:%M'))) AS ts,
       te[i + 1] AS temperature_c, h[i + 1] AS humidity_pct, w[i + 1] AS wind_speed_kmh
FROM p
