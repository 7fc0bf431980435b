-- reads: unified
WITH d AS (
  SELECT platform, ad_date, CAST(sum(CAST(spend AS DECIMAL(18,4))) AS DOUBLE) AS spend
  FROM unified WHERE ad_date IS NOT NULL GROUP BY ALL
), b AS (
  SELECT platform, ad_date, spend,
         count(*) OVER r AS n, avg(spend) OVER r AS m, stddev_pop(spend) OVER r AS s
  FROM d WINDOW r AS (PARTITION BY platform ORDER BY ad_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
), z AS (
  SELECT platform, ad_date, spend,
         CASE WHEN n >= 7 THEN m END AS baseline_mean, CASE WHEN n >= 7 THEN s END AS baseline_std
  FROM b
)
SELECT *, (spend - baseline_mean) / NULLIF(baseline_std, 0) AS z,
       coalesce(abs((spend - baseline_mean) / NULLIF(baseline_std, 0)) > 3, false) AS is_anomaly
FROM z
