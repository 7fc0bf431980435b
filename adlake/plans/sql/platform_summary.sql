-- reads: unified
WITH g AS (
  SELECT coalesce(platform, 'Total') AS platform,
         sum(CAST(spend AS DECIMAL(18,4))) AS spend, CAST(sum(conversions) AS BIGINT) AS conversions,
         CAST(sum(clicks) AS DOUBLE) AS clicks, CAST(sum(impressions) AS DOUBLE) AS impressions,
         sum(CAST(conversion_value AS DECIMAL(18,4))) AS revenue
  FROM unified GROUP BY ROLLUP (platform)
)
SELECT platform, CAST(spend AS DOUBLE) AS spend, conversions,
       clicks / NULLIF(impressions, 0) AS ctr,
       CAST(spend AS DOUBLE) / NULLIF(CAST(conversions AS DOUBLE), 0) AS cpa,
       CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(spend AS DOUBLE), 0) AS roas
FROM g
