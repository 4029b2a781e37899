SELECT make_timestamp(epoch_us(ts)) AS ts, meter_id, city, power_kw, voltage_v,
       make_timestamp(epoch_us(ingested_at)) AS ingested_at, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS ts_date
FROM meter_telemetry
