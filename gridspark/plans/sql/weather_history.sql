WITH u AS ({unpack_weather_payloads}),
v AS (SELECT city, ts, fetched_at, arg_max(temperature_c, (payload_id, position)) AS t
      FROM u WHERE temperature_c IS NOT NULL AND ts IS NOT NULL GROUP BY city, ts, fetched_at),
c AS (SELECT *, lag(t) OVER (PARTITION BY city, ts ORDER BY fetched_at) AS before FROM v)
SELECT city, ts, fetched_at AS known_from, lead(fetched_at) OVER (PARTITION BY city, ts ORDER BY fetched_at) AS known_to,
       t AS temperature_c
FROM c WHERE before IS NULL OR before <> t
