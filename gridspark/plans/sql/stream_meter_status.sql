WITH c AS (
    SELECT meter_id, ts, event_type,
           row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, (event_type = 'offline') DESC) AS rn
    FROM meter_events WHERE event_type IN ('offline', 'online')
),
m AS (SELECT DISTINCT meter_id FROM meter_events)
SELECT m.meter_id, coalesce(c.event_type = 'online', true) AS online,
       make_timestamp(epoch_us(c.ts)) AS status_ts
FROM m LEFT JOIN c ON c.meter_id = m.meter_id AND c.rn = 1
