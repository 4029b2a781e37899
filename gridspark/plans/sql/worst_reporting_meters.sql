WITH h AS ({fct_meter_health})
SELECT CAST(row_number() OVER (ORDER BY reporting_rate, meter_id) AS INTEGER) AS rank, meter_id,
       readings_count, expected_readings, reporting_rate
FROM h ORDER BY reporting_rate, meter_id LIMIT 20
