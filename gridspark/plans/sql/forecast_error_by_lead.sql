WITH u AS ({unpack_weather_payloads}),
p AS (
    SELECT CAST(floor((epoch_us(u.ts) - epoch_us(u.fetched_at)) / 3600000000) AS BIGINT) AS lead_hours,
           u.temperature_c - CAST(w.temperature_c AS DOUBLE) AS err
    FROM u JOIN weather w ON w.city = u.city AND make_timestamp(epoch_us(w.ts)) = u.ts
    WHERE u.temperature_c IS NOT NULL AND w.temperature_c IS NOT NULL
)
SELECT lead_hours, count(*) AS pairs, avg(abs(err)) AS mean_abs_error_c, avg(err) AS bias_c,
       max(abs(err)) AS max_abs_error_c
FROM p GROUP BY lead_hours
