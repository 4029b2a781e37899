-- Each row meets the newest earlier row of its region in an as-of join.
SELECT make_timestamp(epoch_us(g.ts)) AS ts, g.region, make_timestamp(epoch_us(p.ts)) AS prev_ts
FROM (SELECT DISTINCT ts, region FROM grid_conditions) g
ASOF JOIN (SELECT ts, region FROM grid_conditions) p ON g.region = p.region AND g.ts > p.ts
WHERE epoch_us(g.ts) - epoch_us(p.ts) > 20 * 60 * 1000000
