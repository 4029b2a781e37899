WITH r AS (SELECT DISTINCT meter_id, ts FROM meter_telemetry),
n AS (SELECT meter_id, ts, lead(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS next_ts,
             (SELECT max(ts) FROM meter_telemetry) AS clock FROM r),
s AS (SELECT meter_id, ts AS silent_since, next_ts AS resumed_ts FROM n
      WHERE coalesce(next_ts, clock) > ts + INTERVAL 60 SECOND)
SELECT s.*, coalesce((SELECT arg_max(event_type = 'offline', (e.ts, event_type = 'offline')) FROM meter_events e
                      WHERE e.meter_id = s.meter_id AND event_type IN ('offline', 'online')
                        AND e.ts <= s.silent_since + INTERVAL 60 SECOND), FALSE) AS known_offline
FROM s
