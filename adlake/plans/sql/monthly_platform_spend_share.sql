-- reads: unified
WITH m AS (
  SELECT CAST(date_trunc('month', ad_date) AS DATE) AS month_start, platform,
         sum(CAST(spend AS DECIMAL(18,4))) AS spend, CAST(sum(conversions) AS BIGINT) AS conversions
  FROM unified WHERE ad_date IS NOT NULL GROUP BY ALL
)
SELECT month_start, platform, CAST(spend AS DOUBLE) AS spend, conversions,
       CAST(spend AS DOUBLE) / NULLIF(CAST(conversions AS DOUBLE), 0) AS cpa,
       CAST(spend AS DOUBLE) / NULLIF(CAST(sum(spend) OVER (PARTITION BY month_start) AS DOUBLE), 0) AS spend_pct_of_month
FROM m
