SELECT make_timestamp(epoch_us(ts)) AS ts, city, temperature_c, humidity_pct, wind_speed_kmh FROM weather
