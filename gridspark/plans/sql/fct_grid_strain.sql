-- Five-minute strain index, written the direct way: a per-bucket correlated
-- subquery for the forward temperature window and an exact integer test of
-- the mean ratio against the thresholds (ratios scaled by 1e20, half-up).
WITH g AS (
    SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS bucket,
           load_mw,
           CASE WHEN capacity_mw IS NULL OR capacity_mw = 0 THEN NULL
                ELSE sign(load_mw) * sign(capacity_mw) *
                     ((2 * abs(CAST(load_mw * 1000000 AS HUGEINT)) * CAST('100000000000000000000' AS HUGEINT)
                       + abs(CAST(capacity_mw * 1000000 AS HUGEINT)))
                      // (2 * abs(CAST(capacity_mw * 1000000 AS HUGEINT))))
           END AS ratio_e20
    FROM grid_conditions
),
s AS (
    SELECT bucket, avg(load_mw) AS load_mw, sum(ratio_e20) AS ratio_sum, count(ratio_e20) AS ratio_n
    FROM g GROUP BY bucket
),
w AS (SELECT make_timestamp(epoch_us(ts)) AS t, temperature_c FROM weather)
SELECT s.bucket,
       CAST(s.load_mw AS DOUBLE) AS load_mw,
       CASE WHEN ratio_n > 0 THEN CAST(ratio_sum AS DOUBLE) / ratio_n / 1e20 END AS strain_ratio,
       CASE WHEN ratio_n > 0 AND ratio_sum >= CAST('90000000000000000000' AS HUGEINT) * ratio_n THEN 'CRITICAL'
            WHEN ratio_n > 0 AND ratio_sum >= CAST('75000000000000000000' AS HUGEINT) * ratio_n THEN 'ELEVATED'
            ELSE 'NORMAL' END AS strain_level,
       (SELECT CAST(avg(w.temperature_c) AS DOUBLE) FROM w
         WHERE w.t >= s.bucket AND w.t < s.bucket + INTERVAL 1 HOUR) AS statewide_temp_c
FROM s
