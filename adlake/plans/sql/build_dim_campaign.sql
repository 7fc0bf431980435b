-- reads: unified
SELECT md5(concat_ws('-', coalesce(platform, '_dbt_utils_surrogate_key_null_'),
                          coalesce(campaign_id, '_dbt_utils_surrogate_key_null_'))) AS campaign_key,
       md5(platform) AS platform_key, platform, campaign_id, campaign_name,
       CASE WHEN contains(lower(campaign_name), 'retarget') OR contains(lower(campaign_name), 'remarket')
                 OR contains(lower(campaign_name), 'conversion') OR contains(lower(campaign_name), 'shopping') THEN 'Conversion'
            WHEN contains(lower(campaign_name), 'video') OR contains(lower(campaign_name), 'influencer')
                 OR contains(lower(campaign_name), 'collab') THEN 'Engagement'
            WHEN contains(lower(campaign_name), 'aware') OR contains(lower(campaign_name), 'brand') THEN 'Awareness'
            WHEN contains(lower(campaign_name), 'traffic') OR contains(lower(campaign_name), 'search')
                 OR contains(lower(campaign_name), 'generic') OR contains(lower(campaign_name), 'drive') THEN 'Traffic'
            ELSE 'Other' END AS campaign_objective,
       ad_group_count, first_active_date, last_active_date, total_spend, total_conversions
FROM (
  SELECT platform, campaign_id, max(campaign_name) AS campaign_name,
         CAST(count(DISTINCT ad_group_id) AS BIGINT) AS ad_group_count,
         min(ad_date) AS first_active_date, max(ad_date) AS last_active_date,
         CAST(sum(CAST(spend AS DECIMAL(18,4))) AS DOUBLE) AS total_spend,
         CAST(sum(conversions) AS BIGINT) AS total_conversions
  FROM unified GROUP BY platform, campaign_id
)
