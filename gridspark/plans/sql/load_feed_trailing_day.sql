SELECT make_timestamp(epoch_us("Time")) AS "Time", "Load" FROM load_feed
WHERE "Time" >= (SELECT max("Time") FROM load_feed) - INTERVAL 24 HOUR
