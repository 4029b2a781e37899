SELECT make_timestamp(epoch_us(ts)) AS ts, meter_id, city, power_kw, voltage_v,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS bucket
FROM meter_telemetry
