-- reads: unified
WITH days AS (
  SELECT platform, campaign_id, ad_date, campaign_name FROM unified
  WHERE campaign_id IS NOT NULL AND ad_date IS NOT NULL AND campaign_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY platform, campaign_id, ad_date ORDER BY loaded_at DESC, encode(campaign_name) DESC) = 1
),
starts AS (
  SELECT * FROM days
  QUALIFY campaign_name IS DISTINCT FROM lag(campaign_name) OVER (PARTITION BY platform, campaign_id ORDER BY ad_date)
)
SELECT platform, campaign_id, CAST(row_number() OVER w AS INTEGER) AS version, campaign_name,
       CASE WHEN regexp_matches(lower(campaign_name), 'retarget|remarket|conversion|shopping') THEN 'Conversion'
            WHEN regexp_matches(lower(campaign_name), 'video|influencer|collab') THEN 'Engagement'
            WHEN regexp_matches(lower(campaign_name), 'aware|brand') THEN 'Awareness'
            WHEN regexp_matches(lower(campaign_name), 'traffic|search|generic|drive') THEN 'Traffic'
            ELSE 'Other' END AS campaign_objective,
       ad_date AS valid_from, CAST(lead(ad_date) OVER w - 1 AS DATE) AS valid_to, lead(ad_date) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY platform, campaign_id ORDER BY ad_date)
