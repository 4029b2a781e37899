SELECT make_timestamp(epoch_us(ts)) AS ts, region, load_mw, capacity_mw, wind_mw, solar_mw,
       CASE WHEN capacity_mw <> 0 THEN CAST(load_mw AS DOUBLE) / CAST(capacity_mw AS DOUBLE) END AS strain_ratio
FROM grid_conditions
