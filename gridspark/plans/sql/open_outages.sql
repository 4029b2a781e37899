WITH o AS (SELECT DISTINCT meter_id, ts FROM meter_events WHERE event_type = 'offline'),
p AS (
    SELECT o.meter_id, o.ts AS offline_ts, min(r.ts) AS recovered_ts
    FROM o LEFT JOIN meter_events r ON r.meter_id = o.meter_id AND r.event_type = 'online' AND r.ts > o.ts
    GROUP BY o.meter_id, o.ts
)
SELECT p.meter_id, make_timestamp(epoch_us(p.offline_ts)) AS offline_ts, count(t.ts) AS readings_after,
       make_timestamp(epoch_us(max(t.ts))) AS last_reading_ts
FROM p LEFT JOIN meter_telemetry t ON t.meter_id = p.meter_id AND t.ts > p.offline_ts
WHERE p.recovered_ts IS NULL
GROUP BY p.meter_id, p.offline_ts
