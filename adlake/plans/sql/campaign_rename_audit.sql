-- reads: unified
WITH n AS (
  SELECT DISTINCT platform, campaign_id, campaign_name,
         CASE WHEN contains(lower(campaign_name), 'retarget') OR contains(lower(campaign_name), 'remarket')
                   OR contains(lower(campaign_name), 'conversion') OR contains(lower(campaign_name), 'shopping') THEN 'Conversion'
              WHEN contains(lower(campaign_name), 'video') OR contains(lower(campaign_name), 'influencer')
                   OR contains(lower(campaign_name), 'collab') THEN 'Engagement'
              WHEN contains(lower(campaign_name), 'aware') OR contains(lower(campaign_name), 'brand') THEN 'Awareness'
              WHEN contains(lower(campaign_name), 'traffic') OR contains(lower(campaign_name), 'search')
                   OR contains(lower(campaign_name), 'generic') OR contains(lower(campaign_name), 'drive') THEN 'Traffic'
              ELSE 'Other' END AS objective
  FROM unified WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL
)
SELECT platform, campaign_id, CAST(count(*) AS BIGINT) AS name_count, max(campaign_name) AS chosen_name,
       arg_max(objective, campaign_name) AS chosen_objective,
       CAST(count(DISTINCT objective) AS BIGINT) AS objective_count
FROM n GROUP BY platform, campaign_id HAVING count(*) > 1
