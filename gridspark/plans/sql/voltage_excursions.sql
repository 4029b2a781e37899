SELECT make_timestamp(epoch_us(ts)) AS ts, meter_id, city, voltage_v
FROM meter_telemetry WHERE voltage_v < 228 OR voltage_v > 252
