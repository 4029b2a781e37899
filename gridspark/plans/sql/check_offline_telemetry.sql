-- An as-of join gives each outage its end. A reading is offline in every outage that it falls strictly into.
SELECT make_timestamp(epoch_us(t.ts)) AS ts, t.meter_id, t.city, t.power_kw,
       make_timestamp(epoch_us(o.went)) AS offline_ts, make_timestamp(epoch_us(o.back)) AS recovered_ts
FROM ({outage_spans}) o JOIN meter_telemetry t ON t.meter_id = o.meter_id
WHERE t.ts > o.went AND t.ts < coalesce(o.back, TIMESTAMPTZ '9999-01-01')
