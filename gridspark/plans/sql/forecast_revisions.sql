WITH u AS ({unpack_weather_payloads}),
r AS (SELECT *, row_number() OVER (PARTITION BY city, ts ORDER BY fetched_at, payload_id) AS f,
             row_number() OVER (PARTITION BY city, ts ORDER BY fetched_at DESC, payload_id DESC) AS l
      FROM u WHERE temperature_c IS NOT NULL)
SELECT city, ts, count(*) AS versions, min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
       max(temperature_c) - min(temperature_c) AS spread_c,
       max(CASE WHEN f = 1 THEN temperature_c END) AS first_temp_c,
       max(CASE WHEN l = 1 THEN temperature_c END) AS last_temp_c
FROM r GROUP BY city, ts HAVING count(*) >= 2
