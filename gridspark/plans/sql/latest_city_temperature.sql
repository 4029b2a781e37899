WITH w AS (SELECT city, ts, temperature_c,
                  row_number() OVER (PARTITION BY city ORDER BY ts DESC) AS rn FROM weather)
SELECT c.city, make_timestamp(epoch_us(w.ts)) AS latest_ts,
       coalesce(CAST(w.temperature_c AS DOUBLE), 30.0) AS temperature_c
FROM cities c LEFT JOIN w ON w.city = c.city AND w.rn = 1
