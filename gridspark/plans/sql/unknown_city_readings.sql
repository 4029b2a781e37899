WITH u AS (
    SELECT city, count(*) AS readings, count(DISTINCT meter_id) AS meters
    FROM meter_telemetry WHERE city NOT IN (SELECT city FROM cities) GROUP BY city
)
SELECT u.city, u.readings, u.meters,
       (SELECT min(c.city) FROM cities c
         WHERE lower(regexp_replace(c.city, '^\s+|\s+$', '', 'g'))
             = lower(regexp_replace(u.city, '^\s+|\s+$', '', 'g'))) AS canonical
FROM u
