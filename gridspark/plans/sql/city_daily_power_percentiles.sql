-- Nearest-rank percentiles by numbering each group's sorted values.
WITH r AS (
    SELECT city, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, power_kw,
           row_number() OVER (PARTITION BY city, CAST(make_timestamp(epoch_us(ts)) AS DATE) ORDER BY power_kw) AS rn,
           count(*) OVER (PARTITION BY city, CAST(make_timestamp(epoch_us(ts)) AS DATE)) AS n
    FROM meter_telemetry
)
SELECT city, day, max(n) AS readings,
       max(CASE WHEN rn = ceil(0.5 * n) THEN power_kw END) AS p50_kw,
       max(CASE WHEN rn = ceil(0.95 * n) THEN power_kw END) AS p95_kw
FROM r GROUP BY city, day
