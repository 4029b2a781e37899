WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id, ts
                                 ORDER BY ingested_at NULLS LAST, power_kw, voltage_v NULLS LAST, city) AS rn
    FROM meter_telemetry
)
SELECT make_timestamp(epoch_us(ts)) AS ts, meter_id, city, power_kw, voltage_v,
       make_timestamp(epoch_us(ingested_at)) AS ingested_at
FROM r WHERE rn = 1
