-- reads: unified
WITH d AS (
  SELECT platform, ad_date, sum(impressions) AS impressions, sum(clicks) AS clicks,
         sum(CAST(spend AS DECIMAL(18,4))) AS spend, sum(conversions) AS conversions
  FROM unified WHERE ad_date IS NOT NULL GROUP BY ALL
), w AS (
  SELECT platform, ad_date,
         sum(impressions) OVER r AS i7, sum(clicks) OVER r AS c7, sum(spend) OVER r AS s7, sum(conversions) OVER r AS v7
  FROM d WINDOW r AS (PARTITION BY platform ORDER BY ad_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT platform, ad_date, CAST(i7 AS BIGINT) AS impressions_7d, CAST(c7 AS BIGINT) AS clicks_7d,
       CAST(s7 AS DOUBLE) AS spend_7d, CAST(v7 AS BIGINT) AS conversions_7d,
       CAST(c7 AS DOUBLE) / NULLIF(CAST(i7 AS DOUBLE), 0) AS ctr_7d,
       CAST(s7 AS DOUBLE) / NULLIF(CAST(v7 AS DOUBLE), 0) AS cpa_7d
FROM w
