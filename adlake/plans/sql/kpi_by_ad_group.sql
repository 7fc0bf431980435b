-- reads: unified
WITH g AS (
  SELECT platform, campaign_id, ad_group_id, max(ad_group_name) AS ad_group_name, CAST(count(DISTINCT ad_date) AS BIGINT) AS days,
         CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
         CAST(sum(CAST(spend AS DECIMAL(18,4))) AS DOUBLE) AS spend, CAST(sum(conversions) AS BIGINT) AS conversions,
         CAST(sum(CAST(conversion_value AS DECIMAL(18,4))) AS DOUBLE) AS conversion_value
  FROM unified  GROUP BY platform, campaign_id, ad_group_id
)
SELECT *,
       clicks / NULLIF(CAST(impressions AS DOUBLE), 0) AS ctr,
       spend / NULLIF(CAST(clicks AS DOUBLE), 0) AS cpc,
       spend / NULLIF(CAST(conversions AS DOUBLE), 0) AS cpa,
       conversion_value / NULLIF(spend, 0) AS roas
FROM g
