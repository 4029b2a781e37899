WITH s AS ({fct_grid_strain}),
ordered AS (
    SELECT bucket, strain_level, strain_ratio,
           lag(bucket) OVER (ORDER BY bucket) AS prev_bucket,
           lag(strain_level) OVER (ORDER BY bucket) AS prev_level
    FROM s
),
marked AS (
    SELECT *, CASE WHEN prev_level = 'CRITICAL' AND bucket - prev_bucket = INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS is_start
    FROM ordered WHERE strain_level = 'CRITICAL'
),
numbered AS (SELECT *, sum(is_start) OVER (ORDER BY bucket) AS episode FROM marked)
SELECT min(bucket) AS episode_start, max(bucket) AS episode_end, count(*) AS buckets,
       max(strain_ratio) AS peak_ratio
FROM numbered GROUP BY episode
