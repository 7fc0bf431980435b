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
  SELECT u.ad_date, o.campaign_objective, sum(CAST(u.spend AS DECIMAL(18,4))) AS spend
  FROM unified u JOIN o ON u.platform = o.platform AND u.campaign_id IS NOT DISTINCT FROM o.campaign_id
  WHERE u.ad_date IS NOT NULL GROUP BY ALL
)
SELECT ad_date, campaign_objective, CAST(spend AS DOUBLE) AS spend,
       CAST(spend AS DOUBLE) / NULLIF(CAST(sum(spend) OVER (PARTITION BY ad_date) AS DOUBLE), 0) AS spend_pct_of_day
FROM g
