-- reads: unified
WITH c AS (
  SELECT platform, campaign_id, max(campaign_name) AS name FROM unified GROUP BY platform, campaign_id
), o AS (
  SELECT platform, campaign_id,
         CASE WHEN contains(lower(name), 'retarget') OR contains(lower(name), 'remarket')
                   OR contains(lower(name), 'conversion') OR contains(lower(name), 'shopping') THEN 'Conversion'
              WHEN contains(lower(name), 'video') OR contains(lower(name), 'influencer') OR contains(lower(name), 'collab') THEN 'Engagement'
              WHEN contains(lower(name), 'aware') OR contains(lower(name), 'brand') THEN 'Awareness'
              WHEN contains(lower(name), 'traffic') OR contains(lower(name), 'search')
                   OR contains(lower(name), 'generic') OR contains(lower(name), 'drive') THEN 'Traffic'
              ELSE 'Other' END AS campaign_objective
  FROM c
), g AS (
  SELECT o.campaign_objective, u.platform,
         CAST(sum(u.impressions) AS BIGINT) AS impressions, CAST(sum(u.clicks) AS BIGINT) AS clicks,
         CAST(sum(CAST(u.spend AS DECIMAL(18,4))) AS DOUBLE) AS spend, CAST(sum(u.conversions) AS BIGINT) AS conversions,
         CAST(sum(CAST(u.conversion_value AS DECIMAL(18,4))) AS DOUBLE) AS conversion_value
  FROM unified u JOIN o ON u.platform = o.platform AND u.campaign_id IS NOT DISTINCT FROM o.campaign_id
  GROUP BY ALL
)
SELECT *,
       clicks / NULLIF(CAST(impressions AS DOUBLE), 0) AS ctr,
       spend / NULLIF(CAST(clicks AS DOUBLE), 0) AS cpc,
       spend / NULLIF(CAST(conversions AS DOUBLE), 0) AS cpa,
       conversion_value / NULLIF(spend, 0) AS roas
FROM g
