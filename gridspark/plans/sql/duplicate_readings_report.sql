WITH g AS (
    SELECT meter_id, ts, count(*) AS n,
           count(DISTINCT coalesce(city, '<null>') || '|' || coalesce(CAST(power_kw AS VARCHAR), '<null>')
                 || '|' || coalesce(CAST(voltage_v AS VARCHAR), '<null>')) AS versions
    FROM meter_telemetry GROUP BY meter_id, ts
)
SELECT meter_id, count(*) FILTER (WHERE n >= 2) AS repeated_times, sum(n) - count(*) AS extra_rows,
       count(*) FILTER (WHERE versions > 1) AS conflicting_times
FROM g GROUP BY meter_id HAVING count(*) FILTER (WHERE n >= 2) > 0
