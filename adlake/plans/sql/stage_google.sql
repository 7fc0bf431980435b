SELECT 'google' AS platform, date AS ad_date, campaign_id, campaign_name, ad_group_id, ad_group_name,
       impressions, clicks, CAST(cost AS DOUBLE) AS spend, conversions,
       CAST(conversion_value AS DOUBLE) AS conversion_value, quality_score, search_impression_share
FROM raw_google_ads
