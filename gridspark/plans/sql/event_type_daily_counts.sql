SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, event_type, count(*) AS events,
       count(DISTINCT meter_id) AS meters
FROM meter_events GROUP BY 1, 2
