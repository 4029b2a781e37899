SELECT d.meter_id, d.went, u.ts AS back
FROM (SELECT meter_id, ts AS went FROM meter_events WHERE event_type = 'offline' GROUP BY ALL) d
ASOF LEFT JOIN (SELECT meter_id, ts FROM meter_events WHERE event_type = 'online') u
  ON d.meter_id = u.meter_id AND d.went < u.ts
