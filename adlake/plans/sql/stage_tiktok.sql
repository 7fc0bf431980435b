SELECT 'tiktok' AS platform, date AS ad_date, campaign_id, campaign_name,
       adgroup_id AS ad_group_id, adgroup_name AS ad_group_name, impressions, clicks,
       CAST(cost AS DOUBLE) AS spend, conversions, video_views,
       video_watch_25, video_watch_50, video_watch_75, video_watch_100, likes, shares, comments
FROM raw_tiktok_ads
