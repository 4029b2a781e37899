-- Grid rows whose load-to-capacity ratio lies outside [0, 1.5]; zero or NULL capacity passes.
SELECT make_timestamp(epoch_us(ts)) AS ts, region,
       CAST(load_mw AS DOUBLE) / CAST(capacity_mw AS DOUBLE) AS strain_ratio
FROM grid_conditions
WHERE capacity_mw <> 0
  AND (load_mw < 0 * capacity_mw AND capacity_mw > 0 OR load_mw > 0 * capacity_mw AND capacity_mw < 0
       OR (capacity_mw > 0 AND load_mw > 1.5 * capacity_mw)
       OR (capacity_mw < 0 AND load_mw < 1.5 * capacity_mw))
