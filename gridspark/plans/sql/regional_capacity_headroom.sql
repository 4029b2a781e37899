SELECT region, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, count(*) AS rows,
       CAST(max(load_mw) AS DOUBLE) AS peak_load_mw, CAST(max(capacity_mw) AS DOUBLE) AS max_capacity_mw,
       count(*) FILTER (WHERE capacity_mw > 0 AND load_mw >= capacity_mw * 0.95) AS near_capacity_rows,
       count(*) FILTER (WHERE capacity_mw > 0 AND load_mw > capacity_mw) AS over_capacity_rows
FROM grid_conditions GROUP BY 1, 2
