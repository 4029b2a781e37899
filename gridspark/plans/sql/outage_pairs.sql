WITH o AS (SELECT DISTINCT meter_id, ts FROM meter_events WHERE event_type = 'offline')
SELECT o.meter_id, make_timestamp(epoch_us(o.ts)) AS offline_ts,
       make_timestamp(epoch_us(min(r.ts))) AS recovered_ts,
       (epoch_us(min(r.ts)) - epoch_us(o.ts)) / 1e6 AS duration_s
FROM o LEFT JOIN meter_events r ON r.meter_id = o.meter_id AND r.event_type = 'online' AND r.ts > o.ts
GROUP BY o.meter_id, o.ts
