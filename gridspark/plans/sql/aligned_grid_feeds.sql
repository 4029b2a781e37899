WITH l AS ({resample_load_5min}), f AS ({fuel_mix_5min})
SELECT l.bucket, l.load_mw, f.wind_mw, f.solar_mw FROM l JOIN f USING (bucket)
