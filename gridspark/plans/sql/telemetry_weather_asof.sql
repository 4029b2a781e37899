SELECT make_timestamp(epoch_us(t.ts)) AS ts, t.meter_id, t.city, t.power_kw,
       make_timestamp(epoch_us(w.ts)) AS weather_ts, w.temperature_c, w.humidity_pct
FROM meter_telemetry t
ASOF LEFT JOIN weather w ON t.city = w.city AND t.ts >= w.ts
