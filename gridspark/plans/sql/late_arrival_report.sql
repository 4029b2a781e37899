SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 900000000) AS late_rows,
       max(epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS max_lag_s
FROM meter_telemetry GROUP BY 1
