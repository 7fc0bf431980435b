SELECT 'facebook' AS platform, date AS ad_date, campaign_id, campaign_name,
       ad_set_id AS ad_group_id, ad_set_name AS ad_group_name, impressions, clicks,
       CAST(spend AS DOUBLE) AS spend, conversions, video_views, engagement_rate, reach, frequency
FROM raw_facebook_ads
