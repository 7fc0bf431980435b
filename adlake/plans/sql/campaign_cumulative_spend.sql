-- reads: unified
WITH d AS (
  SELECT platform, campaign_id, ad_date, sum(CAST(spend AS DECIMAL(18,4))) AS spend
  FROM unified WHERE ad_date IS NOT NULL GROUP BY ALL
)
SELECT platform, campaign_id, ad_date, CAST(spend AS DOUBLE) AS spend,
       CAST(sum(spend) OVER (PARTITION BY platform, campaign_id ORDER BY ad_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_spend
FROM d
