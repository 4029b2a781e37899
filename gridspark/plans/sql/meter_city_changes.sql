WITH r AS (
    SELECT meter_id, city,
           row_number() OVER (PARTITION BY meter_id ORDER BY ts, city) AS f,
           row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, city) AS l
    FROM meter_telemetry
)
SELECT meter_id, count(DISTINCT city) AS cities,
       max(CASE WHEN f = 1 THEN city END) AS first_city, max(CASE WHEN l = 1 THEN city END) AS last_city
FROM r GROUP BY meter_id HAVING count(DISTINCT city) > 1
