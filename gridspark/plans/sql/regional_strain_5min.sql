-- Strain per region and bucket with an exact integer threshold test (ratios scaled by 1e20, half-up).
WITH g AS (
    SELECT region, make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS bucket, load_mw,
           CASE WHEN capacity_mw IS NULL OR capacity_mw = 0 THEN NULL
                ELSE sign(load_mw) * sign(capacity_mw) *
                     ((2 * abs(CAST(load_mw * 1000000 AS HUGEINT)) * CAST('100000000000000000000' AS HUGEINT)
                       + abs(CAST(capacity_mw * 1000000 AS HUGEINT)))
                      // (2 * abs(CAST(capacity_mw * 1000000 AS HUGEINT))))
           END AS ratio_e20
    FROM grid_conditions
),
s AS (SELECT region, bucket, avg(load_mw) AS load_mw, sum(ratio_e20) AS rs, count(ratio_e20) AS rn
      FROM g GROUP BY region, bucket)
SELECT region, bucket, CAST(load_mw AS DOUBLE) AS load_mw,
       CASE WHEN rn > 0 THEN CAST(rs AS DOUBLE) / rn / 1e20 END AS strain_ratio,
       CASE WHEN rn > 0 AND rs >= CAST('90000000000000000000' AS HUGEINT) * rn THEN 'CRITICAL'
            WHEN rn > 0 AND rs >= CAST('75000000000000000000' AS HUGEINT) * rn THEN 'ELEVATED'
            ELSE 'NORMAL' END AS strain_level
FROM s
