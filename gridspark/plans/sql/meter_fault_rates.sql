WITH r AS (SELECT meter_id, count(*) AS readings FROM meter_telemetry GROUP BY meter_id),
f AS (SELECT meter_id, count(*) AS faults FROM meter_events WHERE event_type = 'fault' GROUP BY meter_id)
SELECT r.meter_id, r.readings, coalesce(f.faults, 0) AS faults,
       coalesce(f.faults, 0) * 1000.0 / r.readings AS faults_per_1000
FROM r LEFT JOIN f USING (meter_id)
