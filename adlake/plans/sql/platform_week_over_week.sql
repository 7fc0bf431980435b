-- reads: unified
WITH w AS (
  SELECT platform, CAST(date_trunc('week', ad_date) AS DATE) AS week_start,
         sum(CAST(spend AS DECIMAL(18,4))) AS spend, CAST(sum(conversions) AS BIGINT) AS conversions
  FROM unified WHERE ad_date IS NOT NULL GROUP BY ALL
)
SELECT w.platform, w.week_start, CAST(w.spend AS DOUBLE) AS spend, w.conversions,
       CAST(w.spend AS DOUBLE) / NULLIF(CAST(w.conversions AS DOUBLE), 0) AS cpa,
       CAST(p.spend AS DOUBLE) AS prev_spend,
       CAST(w.spend AS DOUBLE) / NULLIF(CAST(p.spend AS DOUBLE), 0) - 1 AS spend_change
FROM w LEFT JOIN w AS p ON p.platform = w.platform AND p.week_start = w.week_start - INTERVAL 7 DAYS
