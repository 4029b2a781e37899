-- Readings and closed outages are stacked as one list of facts and summed per meter.
SELECT meter_id, readings_count, make_timestamp(last_us) AS last_seen, outages AS offline_events_count,
       CAST(off_us AS DOUBLE) / 1e6 AS total_offline_seconds,
       greatest(last_us - first_us - off_us, 0) / 5e6 + 1 AS expected_readings,
       readings_count / (greatest(last_us - first_us - off_us, 0) / 5e6 + 1) AS reporting_rate
FROM (
    SELECT meter_id, count(seen_us) AS readings_count, min(seen_us) AS first_us, max(seen_us) AS last_us,
           count(off) AS outages, coalesce(sum(off), 0) AS off_us
    FROM (SELECT meter_id, epoch_us(ts) AS seen_us, NULL::BIGINT AS off FROM meter_telemetry
          UNION ALL
          SELECT meter_id, NULL, epoch_us(back) - epoch_us(went) FROM ({outage_spans}) WHERE back IS NOT NULL)
    GROUP BY meter_id)
WHERE readings_count > 0
